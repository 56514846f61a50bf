-- Least squares by way of residuals: altitude is regressed out of speed and heading first.
-- uses: observations
WITH cases AS (
    SELECT aircraft_type, ground_speed AS s, altitude / 1000 AS a, sin(radians(heading)) AS e
    FROM observations
    WHERE onground = 0 AND altitude BETWEEN 0 AND 50000 AND ground_speed BETWEEN 0 AND 700 AND heading IS NOT NULL
), residuals AS (
    SELECT *, s - regr_slope(s, a) OVER w * a AS s_left, e - regr_slope(e, a) OVER w * a AS e_left
    FROM cases
    WINDOW w AS (PARTITION BY aircraft_type)
    QUALIFY count(*) OVER w >= 10 AND var_pop(a) OVER w > 0
), winds AS (
    SELECT aircraft_type, regr_slope(s_left, e_left) AS eastward
    FROM residuals GROUP BY ALL HAVING var_pop(e_left) > 1e-20
)
SELECT aircraft_type, count(*) AS observations,
       regr_intercept(s - eastward * e, a) AS intercept, regr_slope(s - eastward * e, a) AS per_1000_feet, eastward,
       sqrt(abs(var_pop(s - eastward * e) * (1 - regr_r2(s - eastward * e, a)))) AS rmse
FROM cases LEFT JOIN winds USING (aircraft_type)
GROUP BY aircraft_type, eastward
