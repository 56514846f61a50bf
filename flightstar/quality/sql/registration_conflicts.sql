-- Observations whose registration an earlier one of the snapshot holds.
-- uses: observations
SELECT snapshot_ts, ingest_seq, aircraft_registration, flight_id, airline_iata,
       first_value(flight_id) OVER w AS holder_flight_id, first_value(airline_iata) OVER w AS holder_airline_iata,
       airline_iata IS DISTINCT FROM holder_airline_iata AS airline_differs
FROM observations
WINDOW w AS (PARTITION BY snapshot_ts, aircraft_registration ORDER BY ingest_seq)
QUALIFY row_number() OVER w > 1
