-- The closest airport to each observation, found by measuring them all.
-- uses: observations, known_airports
WITH measured AS (
    SELECT *, (SELECT min({'km': 2 * 6371 * asin(sqrt(pow(sin(radians(k.latitude - f.latitude) / 2), 2)
                   + cos(radians(f.latitude)) * cos(radians(k.latitude))
                       * pow(sin(radians(k.longitude - f.longitude) / 2), 2))),
                   'iata': iata})
               FROM known_airports k WHERE abs(k.latitude) <= 90 AND abs(k.longitude) <= 180) AS closest
    FROM (FROM observations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) f
)
SELECT ingest_seq, flight_id, closest.iata AS airport_iata, closest.km AS distance_km,
       CASE airport_iata WHEN origin_airport THEN 'origin'
                         WHEN destination_airport THEN 'destination' ELSE 'other' END AS role
FROM measured
