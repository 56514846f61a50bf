-- Activity per hour, day, month and year, and in all.
-- uses: datetimes_dim
SELECT CASE WHEN hour IS NOT NULL THEN 'hour' WHEN day IS NOT NULL THEN 'day' WHEN month IS NOT NULL THEN 'month'
            WHEN year IS NOT NULL THEN 'year' ELSE 'all' END AS level,
       year, month, day, hour,
       count(*) AS observations, count(DISTINCT flight_id) AS flights,
       count(DISTINCT aircraft_registration) AS aircraft,
       count(*) FILTER (onground = 0) AS airborne, avg(altitude) FILTER (onground = 0) AS mean_altitude
FROM observations f JOIN datetimes_dim t ON t.snapshot_ts = f.snapshot_ts AND t.utc = f.time
WHERE year IS NOT NULL
GROUP BY ROLLUP (year, month, day, hour)
HAVING count(*) > 0
