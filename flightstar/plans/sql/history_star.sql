-- The described facts with dimensions numbered over the whole history.
-- uses: airport_mentions, airline_names
WITH airports AS (
    SELECT iata, airport, row_number() OVER (ORDER BY min((role, ingest_seq))) - 1 AS id
    FROM airport_mentions JOIN known_airports USING (iata) GROUP BY iata, airport
), airlines AS (
    SELECT airline_iata, airline_name, row_number() OVER (ORDER BY min(ingest_seq)) - 1 AS id
    FROM observations LEFT JOIN airline_names USING (airline_iata)
    WHERE airline_iata IS NOT NULL GROUP BY airline_iata, airline_name
), aircraft AS (
    SELECT *, row_number() OVER (ORDER BY ingest_seq) - 1 AS id
    FROM (SELECT DISTINCT ON (aircraft_registration) * FROM observations ORDER BY ingest_seq)
), seconds AS (
    SELECT time AS utc, row_number() OVER (ORDER BY min(ingest_seq)) - 1 AS id
    FROM observations WHERE time IS NOT NULL GROUP BY time
)
SELECT f.snapshot_ts, f.ingest_seq, o.id AS origin_airport_id, d.id AS destination_airport_id,
       a.id AS aircraft_id, t.id AS datetimes_id,
       o.iata AS origin_iata, o.airport AS origin_name, d.iata AS destination_iata, d.airport AS destination_name,
       a.aircraft_registration, a.aircraft_model, l.id AS airline_id, l.airline_iata, l.airline_name, t.utc
FROM observations f
JOIN aircraft a USING (aircraft_registration)
LEFT JOIN airports o ON o.iata = f.origin_airport
LEFT JOIN airports d ON d.iata = f.destination_airport
LEFT JOIN airlines l ON l.airline_iata = a.airline_iata
LEFT JOIN seconds t ON t.utc = f.time
