-- The airports that answers mention, with the latest value of each attribute.
-- uses: detail_objects
WITH ends AS (
    SELECT detail_seq, 0 AS role, object -> 'origin' AS airport FROM detail_objects
    UNION ALL
    SELECT detail_seq, 1, object -> 'destination' FROM detail_objects
), mentions AS (
    SELECT detail_seq, role,
           nullif(airport ->> 'iata', 'N/A') AS iata,
           nullif(airport ->> 'icao', 'N/A') AS icao,
           nullif(airport ->> 'name', 'N/A') AS name,
           try_cast(airport ->> 'latitude' AS DOUBLE) AS latitude,
           try_cast(airport ->> 'longitude' AS DOUBLE) AS longitude
    FROM ends
)
SELECT iata,
       last(icao ORDER BY detail_seq, role) FILTER (icao IS NOT NULL) AS icao,
       last(name ORDER BY detail_seq, role) FILTER (name IS NOT NULL) AS name,
       last(latitude ORDER BY detail_seq, role) FILTER (latitude IS NOT NULL) AS latitude,
       last(longitude ORDER BY detail_seq, role) FILTER (longitude IS NOT NULL) AS longitude,
       count(*) AS mentions,
       iata IN (SELECT iata FROM airport_lookup WHERE iata IS NOT NULL) AS in_lookup
FROM mentions
WHERE iata IS NOT NULL
GROUP BY iata
