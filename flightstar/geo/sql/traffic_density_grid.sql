-- Airborne observations per cell, at three cell sizes.
-- uses: observations
SELECT cell_degrees, floor(latitude / cell_degrees)::INT AS cell_y,
       floor(if(longitude = 180, -180, longitude) / cell_degrees)::INT AS cell_x,
       count(*) AS observations, count(DISTINCT aircraft_registration) AS aircraft, avg(altitude) AS mean_altitude
FROM (SELECT *, unnest([1, 4, 16]) AS cell_degrees FROM observations)
WHERE onground = 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL
