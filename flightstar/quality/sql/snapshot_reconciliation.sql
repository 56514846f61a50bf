-- Each snapshot's records by their fate, and its facts by what they lack.
-- uses: flights_fact
WITH records AS (
    SELECT r.snapshot_ts, e.aircraft_model, e.airline_iata, origin_airport_id, destination_airport_id, datetimes_id,
           CASE WHEN e.ingest_seq IS NULL THEN 'other_type'
                WHEN e.ingest_seq > min(e.ingest_seq) OVER (PARTITION BY e.snapshot_ts, e.flight_id) THEN 'duplicates'
                WHEN f.ingest_seq IS NULL THEN 'unregistered'
                ELSE 'fact_rows' END AS fate
    FROM flight_feed r
    LEFT JOIN extract_flights e ON e.ingest_seq = r.ingest_seq
    LEFT JOIN flights_fact f ON f.ingest_seq = r.ingest_seq
)
SELECT snapshot_ts, count(*) AS feed_rows,
       count(*) FILTER (fate = 'other_type') AS other_type,
       count(*) FILTER (fate = 'duplicates') AS duplicates,
       count(*) FILTER (fate = 'unregistered') AS unregistered,
       count(*) FILTER (fate = 'fact_rows') AS fact_rows,
       count(*) FILTER (fate = 'fact_rows' AND aircraft_model IS NULL) AS no_model,
       count(*) FILTER (fate = 'fact_rows' AND airline_iata IS NULL) AS no_airline,
       count(*) FILTER (fate = 'fact_rows' AND origin_airport_id IS NULL) AS no_origin_key,
       count(*) FILTER (fate = 'fact_rows' AND destination_airport_id IS NULL) AS no_destination_key,
       count(*) FILTER (fate = 'fact_rows' AND datetimes_id IS NULL) AS no_time_key
FROM records
GROUP BY snapshot_ts
