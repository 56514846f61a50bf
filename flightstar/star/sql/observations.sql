-- The first record of each flight of a snapshot, if it has a registration.
-- uses: extract_flights
SELECT * FROM extract_flights
QUALIFY row_number() OVER (PARTITION BY snapshot_ts, flight_id ORDER BY ingest_seq) = 1
    AND aircraft_registration IS NOT NULL
