-- Each flight beside the same aircraft's next one.
-- uses: flight_tracks
SELECT aircraft_registration, flight_id, lead(flight_id) OVER w AS next_flight_id,
       destination_airport AS arrival_airport, lead(origin_airport) OVER w AS departure_airport,
       date_sub('minute', last_seen, lead(first_seen) OVER w) AS gap_minutes,
       CASE WHEN lead(first_seen) OVER w <= last_seen THEN 'overlap'
            WHEN arrival_airport = departure_airport THEN 'turnaround'
            WHEN arrival_airport <> departure_airport THEN 'broken_chain'
            ELSE 'unknown' END AS status
FROM flight_tracks
WINDOW w AS (PARTITION BY aircraft_registration ORDER BY first_seen, flight_id)
QUALIFY next_flight_id IS NOT NULL
