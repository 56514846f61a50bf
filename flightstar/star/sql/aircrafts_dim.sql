-- Each snapshot's registrations, numbered and described as first seen.
-- uses: observations, airlines_dim
SELECT snapshot_ts, row_number() OVER (PARTITION BY snapshot_ts ORDER BY ingest_seq) - 1 AS id,
       aircraft_registration, aircraft_model, aircraft_code, airlines_dim.id AS airline_id
FROM (SELECT DISTINCT ON (snapshot_ts, aircraft_registration) * FROM observations ORDER BY ingest_seq)
LEFT JOIN airlines_dim USING (snapshot_ts, airline_iata)
