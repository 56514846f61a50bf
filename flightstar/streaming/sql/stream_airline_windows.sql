-- Each airline's observations in two-hour windows that start every half hour.
-- uses: observations, airline_names
SELECT make_timestamp((time // 1800 - back) * 1800 * 1000000) AS window_start, airline_iata, airline_name,
       count(*) AS observations, count(*) FILTER (onground = 0) AS airborne,
       avg(ground_speed) FILTER (onground = 0) AS mean_speed
FROM (SELECT *, unnest(range(4)) AS back
    FROM observations WHERE airline_iata IS NOT NULL AND time BETWEEN 0 AND 4000000000)
LEFT JOIN airline_names USING (airline_iata)
GROUP BY ALL
