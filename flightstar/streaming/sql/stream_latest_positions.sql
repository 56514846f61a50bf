-- Each aircraft's observation with the greatest position time.
-- uses: observations
SELECT DISTINCT ON (aircraft_registration)
       aircraft_registration, ingest_seq, snapshot_ts, time, flight_id, airline_iata, latitude, longitude, altitude,
       onground
FROM observations
WHERE time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
ORDER BY time DESC, ingest_seq
