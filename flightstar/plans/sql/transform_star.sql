-- The rows of all five tables in one list.
-- uses: clean_flights, flights_fact
SELECT f.snapshot_ts, 'flights_fact' AS table_name, row_no AS id, flight_id AS natural_key,
       NULL::VARCHAR AS description,
       concat(origin_airport_id, ',', destination_airport_id, ',', aircraft_id, ',', datetimes_id) AS parent_keys
FROM flights_fact f JOIN clean_flights USING (ingest_seq)
UNION ALL SELECT snapshot_ts, 'airports_dim', id, airport_iata, airport_name, NULL FROM airports_dim
UNION ALL SELECT snapshot_ts, 'aircrafts_dim', id, aircraft_registration, aircraft_model, concat(airline_id)
FROM aircrafts_dim
UNION ALL SELECT snapshot_ts, 'airlines_dim', id, airline_iata, airline_name, NULL FROM airlines_dim
UNION ALL SELECT snapshot_ts, 'datetimes_dim', id, utc::VARCHAR, NULL, NULL FROM datetimes_dim
