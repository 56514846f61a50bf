-- Each flight's position at the ten-minute marks between its reports.
-- uses: observations
WITH reports AS (
    SELECT DISTINCT ON (flight_id, time) flight_id, time::HUGEINT AS time, latitude, longitude,
           altitude::DOUBLE AS altitude
    FROM observations
    WHERE flight_id IS NOT NULL AND time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    ORDER BY ingest_seq
), segments AS (
    SELECT reports AS a, lead(reports) OVER (PARTITION BY flight_id ORDER BY time) AS b FROM reports
), marks AS (
    SELECT *, (a.time // 600 + unnest(range(7))) * 600 AS mark FROM segments WHERE b.time - a.time <= 3600
), placed AS (
    SELECT *, (mark - a.time) / (b.time - a.time) AS part, b.longitude - a.longitude AS turn,
           a.longitude + part * CASE WHEN turn > 180 THEN turn - 360
                                     WHEN turn < -180 THEN turn + 360 ELSE turn END AS east
    FROM marks
    WHERE mark >= a.time AND mark < b.time
)
SELECT a.flight_id, mark::BIGINT AS utc, a.latitude + part * (b.latitude - a.latitude) AS latitude,
       east - 360 * floor((east + 180) / 360) AS longitude, a.altitude + part * (b.altitude - a.altitude) AS altitude
FROM placed
