-- Ground-speed statistics per type and altitude band.
-- uses: observations
SELECT aircraft_type, floor(altitude / 5000)::BIGINT * 5000 AS band, count(*) AS observations,
       avg(ground_speed) AS mean_speed, stddev_samp(ground_speed) AS stddev_speed,
       quantile_cont(ground_speed::DOUBLE, 0.1) AS p10_speed,
       quantile_cont(ground_speed::DOUBLE, 0.5) AS median_speed,
       quantile_cont(ground_speed::DOUBLE, 0.9) AS p90_speed
FROM observations
WHERE onground = 0 AND altitude IS NOT NULL AND ground_speed IS NOT NULL
GROUP BY ALL
