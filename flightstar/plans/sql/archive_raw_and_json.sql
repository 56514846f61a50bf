-- The fleet's feed records under the star's names, with the members of their first answer.
-- uses: collected_records, scan_flight_details
WITH answers AS (SELECT DISTINCT ON (snapshot_ts, flight_id) * FROM scan_flight_details ORDER BY detail_seq)
SELECT f.snapshot_ts, ingest_seq, nullif(id, 'N/A') AS flight_id, heading, altitude, ground_speed,
       nullif(origin_airport_iata, 'N/A') AS origin_airport,
       nullif(destination_airport_iata, 'N/A') AS destination_airport,
       nullif(airline_iata, 'N/A') AS airline_iata,
       on_ground AS onground, latitude, longitude,
       nullif(registration, 'N/A') AS aircraft_registration, aircraft_model,
       nullif(aircraft_code, 'N/A') AS aircraft_code, aircraft_country_id, aircraft_type, time,
       vertical_speed, nullif(callsign, 'N/A') AS callsign, aircraft_age, status_text
FROM collected_records f
LEFT JOIN answers a ON a.snapshot_ts = f.snapshot_ts AND a.flight_id = nullif(f.id, 'N/A')
WHERE aircraft_type IN ('E170', 'E75L', 'E75S', 'E190', 'E290', 'E195', 'E295', 'E135', 'E145')
