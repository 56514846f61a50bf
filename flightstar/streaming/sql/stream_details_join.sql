-- Every flight row with its first answer.
-- uses: extract_flights
SELECT snapshot_ts, ingest_seq, flight_id, min(detail_seq) AS detail_seq, aircraft_model, aircraft_country_id
FROM extract_flights LEFT JOIN flight_details USING (snapshot_ts, flight_id)
GROUP BY ALL
