-- Observations reached at more than 1,500 km/h.
-- uses: observations
WITH steps AS (
    SELECT *, lag(ingest_seq) OVER w AS previous_seq, try_cast(time::HUGEINT - lag(time) OVER w AS BIGINT) AS seconds,
           lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0
    FROM observations
    WHERE flight_id IS NOT NULL AND time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    WINDOW w AS (PARTITION BY flight_id ORDER BY time, ingest_seq)
)
SELECT flight_id, ingest_seq, previous_seq, seconds,
       2 * 6371 * asin(sqrt(pow(sin(radians(latitude - lat0) / 2), 2)
           + cos(radians(lat0)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon0) / 2), 2))) AS distance_km,
       distance_km / seconds * 3600 AS speed_kmh
FROM steps
WHERE seconds > 0 AND speed_kmh > 1500
