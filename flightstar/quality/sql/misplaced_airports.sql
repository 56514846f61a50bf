-- Known airports that most departing flights were seen standing more than 25 km from.
-- uses: observations, known_airports
WITH flights AS (
    SELECT *, min(snapshot_ts) FILTER (onground = 0) OVER (PARTITION BY flight_id) AS first_airborne
    FROM observations
    WHERE flight_id IS NOT NULL
), departures AS (
    SELECT DISTINCT ON (flight_id) * FROM flights
    WHERE onground = 1 AND snapshot_ts < first_airborne
      AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
    ORDER BY snapshot_ts
), measured AS (
    SELECT k.*, radians(f.latitude) AS lat, radians(f.longitude) AS lon,
           2 * 6371 * asin(sqrt(pow(sin((lat - radians(k.latitude)) / 2), 2)
               + cos(lat) * cos(radians(k.latitude)) * pow(sin((lon - radians(k.longitude)) / 2), 2))) > 25 AS far
    FROM departures f JOIN known_airports k ON iata = origin_airport
), summed AS (
    SELECT iata, airport, latitude, longitude, count(*) AS departures, count(*) FILTER (far) AS far_departures,
           sum(cos(lat) * cos(lon)) FILTER (far) AS x, sum(cos(lat) * sin(lon)) FILTER (far) AS y,
           sum(sin(lat)) FILTER (far) AS z
    FROM measured
    GROUP BY ALL
)
SELECT iata AS airport_iata, airport AS airport_name, departures, far_departures,
       latitude AS listed_latitude, longitude AS listed_longitude,
       degrees(atan2(z, sqrt(x * x + y * y))) AS seen_latitude, degrees(atan2(y, x)) AS seen_longitude
FROM summed
WHERE far_departures > departures / 2
