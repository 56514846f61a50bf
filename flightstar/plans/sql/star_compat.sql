-- The described facts with one aircraft per flight, and no airports from flights without an origin.
-- uses: clean_flights, airport_mentions, airlines_dim, datetimes_dim
WITH airports AS (
    SELECT snapshot_ts, iata, airport,
           row_number() OVER (PARTITION BY snapshot_ts ORDER BY min((role, ingest_seq))) - 1 AS id
    FROM airport_mentions JOIN known_airports USING (iata)
    WHERE origin_airport IS NOT NULL
    GROUP BY snapshot_ts, iata, airport
)
SELECT f.snapshot_ts, f.ingest_seq, o.id AS origin_airport_id, d.id AS destination_airport_id,
       f.row_no AS aircraft_id, t.id AS datetimes_id,
       o.iata AS origin_iata, o.airport AS origin_name, d.iata AS destination_iata, d.airport AS destination_name,
       f.aircraft_registration, f.aircraft_model, l.id AS airline_id, l.airline_iata, l.airline_name, t.utc
FROM clean_flights f
LEFT JOIN airports o ON o.snapshot_ts = f.snapshot_ts AND o.iata = f.origin_airport
LEFT JOIN airports d ON d.snapshot_ts = f.snapshot_ts AND d.iata = f.destination_airport
LEFT JOIN airlines_dim l ON l.snapshot_ts = f.snapshot_ts AND l.airline_iata = f.airline_iata
LEFT JOIN datetimes_dim t ON t.snapshot_ts = f.snapshot_ts AND t.utc = f.time
