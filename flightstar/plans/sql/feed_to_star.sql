-- The published facts with what their keys lead to. CSV reads empty text back as null.
-- uses: label_owners, flights_fact
SELECT snapshot, f.* EXCLUDE (snapshot_ts, ingest_seq),
       nullif(o.airport_iata, '') AS origin_iata, nullif(o.airport_name, '') AS origin_name,
       nullif(d.airport_iata, '') AS destination_iata, nullif(d.airport_name, '') AS destination_name,
       nullif(aircraft_registration, '') AS aircraft_registration, nullif(aircraft_model, '') AS aircraft_model,
       airline_id, nullif(airline_iata, '') AS airline_iata, airline_name, utc
FROM flights_fact f
JOIN label_owners s ON s.snapshot_ts = f.snapshot_ts
LEFT JOIN airports_dim o ON o.snapshot_ts = f.snapshot_ts AND o.id = origin_airport_id
LEFT JOIN airports_dim d ON d.snapshot_ts = f.snapshot_ts AND d.id = destination_airport_id
LEFT JOIN aircrafts_dim a ON a.snapshot_ts = f.snapshot_ts AND a.id = aircraft_id
LEFT JOIN airlines_dim l ON l.snapshot_ts = f.snapshot_ts AND l.id = airline_id
LEFT JOIN datetimes_dim t ON t.snapshot_ts = f.snapshot_ts AND t.id = datetimes_id
