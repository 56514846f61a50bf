-- Observations between two different known airports, with their names and distance.
-- uses: observations, known_airports
SELECT f.*, o.airport AS origin_name, d.airport AS destination_name,
       2 * 6371 * asin(sqrt(pow(sin(radians(d.latitude - o.latitude) / 2), 2)
           + cos(radians(o.latitude)) * cos(radians(d.latitude)) * pow(sin(radians(d.longitude - o.longitude) / 2), 2)))
           AS distance_km
FROM observations f
JOIN known_airports o ON o.iata = origin_airport
JOIN known_airports d ON d.iata = destination_airport
WHERE origin_airport <> destination_airport
