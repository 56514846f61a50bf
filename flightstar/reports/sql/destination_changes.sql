-- Observations whose known destination differs from the flight's one before.
-- uses: observations, known_airports
WITH steps AS (
    SELECT flight_id, snapshot_ts, airline_iata, lag(iata) OVER w AS old_destination, iata AS new_destination,
           lag(k.latitude) OVER w AS lat0, lag(k.longitude) OVER w AS lon0, k.latitude AS lat1, k.longitude AS lon1
    FROM observations JOIN known_airports k ON iata = destination_airport
    WHERE flight_id IS NOT NULL
    WINDOW w AS (PARTITION BY flight_id ORDER BY snapshot_ts)
)
SELECT flight_id, snapshot_ts, airline_iata, old_destination, new_destination,
       2 * 6371 * asin(sqrt(pow(sin(radians(lat1 - lat0) / 2), 2)
           + cos(radians(lat0)) * cos(radians(lat1)) * pow(sin(radians(lon1 - lon0) / 2), 2))) AS distance_km
FROM steps
WHERE old_destination <> new_destination
