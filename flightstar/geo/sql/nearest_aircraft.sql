-- The closest other aircraft within 50 km, found by measuring all in the snapshot.
-- uses: observations
WITH airborne AS (
    SELECT * REPLACE (CASE WHEN abs(latitude) = 90 THEN 0 WHEN longitude = -180 THEN 180
                           ELSE longitude END AS longitude)
    FROM observations WHERE onground = 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
        AND (latitude <> 0 OR longitude <> 0)
)
SELECT DISTINCT ON (a.ingest_seq) a.snapshot_ts, a.ingest_seq, b.ingest_seq AS neighbour_seq,
       2 * 6371 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))
           AS distance_km,
       abs(a.altitude::BIGINT - b.altitude) AS vertical_feet
FROM airborne a JOIN airborne b ON a.snapshot_ts = b.snapshot_ts AND a.aircraft_registration <> b.aircraft_registration
WHERE distance_km <= 50
ORDER BY distance_km, neighbour_seq
