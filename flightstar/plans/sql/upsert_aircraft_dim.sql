-- The lasting aircraft dimension, as if everything were loaded at once.
-- uses: observations
SELECT row_number() OVER (ORDER BY min((snapshot_ts, ingest_seq))) - 1 AS id, aircraft_registration,
       last(aircraft_model ORDER BY snapshot_ts, ingest_seq) FILTER (aircraft_model IS NOT NULL)
           AS aircraft_model,
       last(aircraft_code ORDER BY snapshot_ts, ingest_seq) FILTER (aircraft_code IS NOT NULL)
           AS aircraft_code,
       last(aircraft_country_id ORDER BY snapshot_ts, ingest_seq) FILTER (aircraft_country_id IS NOT NULL)
           AS aircraft_country_id,
       last(airline_iata ORDER BY snapshot_ts, ingest_seq) FILTER (airline_iata IS NOT NULL)
           AS airline_iata,
       min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen, count(*) AS observations
FROM observations
GROUP BY aircraft_registration
