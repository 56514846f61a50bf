-- Each snapshot's known airports: origins as first seen, then the other destinations.
-- uses: airport_mentions
SELECT snapshot_ts, airport AS airport_name, iata AS airport_iata, icao AS airport_icao,
       latitude AS airport_latitude, longitude AS airport_longitude,
       region_name AS airport_region_name, country_code AS airport_country_code,
       row_number() OVER (PARTITION BY snapshot_ts ORDER BY role, ingest_seq) - 1 AS id
FROM (SELECT DISTINCT ON (snapshot_ts, iata) * FROM airport_mentions ORDER BY role, ingest_seq)
JOIN known_airports USING (iata)
