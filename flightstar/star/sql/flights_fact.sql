-- The measures and keys of every observation.
-- uses: observations, airports_dim, aircrafts_dim, datetimes_dim
SELECT f.snapshot_ts, ingest_seq, heading, altitude, ground_speed, onground, latitude, longitude,
       o.id AS origin_airport_id, d.id AS destination_airport_id, a.id AS aircraft_id, t.id AS datetimes_id
FROM observations f
LEFT JOIN airports_dim o ON o.snapshot_ts = f.snapshot_ts AND o.airport_iata = f.origin_airport
LEFT JOIN airports_dim d ON d.snapshot_ts = f.snapshot_ts AND d.airport_iata = f.destination_airport
LEFT JOIN aircrafts_dim a ON a.snapshot_ts = f.snapshot_ts AND a.aircraft_registration = f.aircraft_registration
LEFT JOIN datetimes_dim t ON t.snapshot_ts = f.snapshot_ts AND t.utc = f.time
