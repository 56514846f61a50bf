-- The facts in the warehouse's types, with the columns that its dimensions add.
-- uses: flights_fact
WITH aircraft AS (SELECT DISTINCT ON (snapshot_ts, aircraft_registration) * FROM observations ORDER BY ingest_seq)
SELECT f.snapshot_ts, row_number() OVER (PARTITION BY f.snapshot_ts ORDER BY f.ingest_seq) - 1 AS id,
       f.heading, f.altitude, f.ground_speed, f.onground <> 0 AS onground,
       f.latitude::FLOAT AS latitude, f.longitude::FLOAT AS longitude,
       origin_airport_id, destination_airport_id, aircraft_id, datetimes_id,
       a.aircraft_country_id, a.airline_iata, NULL::VARCHAR AS airline_country, k.latitude::FLOAT AS origin_latitude
FROM flights_fact f
JOIN observations o USING (ingest_seq)
JOIN aircraft a ON a.snapshot_ts = o.snapshot_ts AND a.aircraft_registration = o.aircraft_registration
LEFT JOIN known_airports k ON k.iata = o.origin_airport
