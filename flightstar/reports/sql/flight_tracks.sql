-- One row per flight.
-- uses: observations
WITH steps AS (
    SELECT flight_id, latitude, longitude, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0
    FROM observations
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    WINDOW w AS (PARTITION BY flight_id ORDER BY snapshot_ts)
), lengths AS (
    SELECT flight_id,
           sum(2 * 6371 * asin(sqrt(pow(sin(radians(latitude - lat0) / 2), 2)
               + cos(radians(lat0)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon0) / 2), 2)))) AS km
    FROM steps GROUP BY flight_id
)
SELECT flight_id,
       last(aircraft_registration ORDER BY snapshot_ts) FILTER (aircraft_registration IS NOT NULL)
           AS aircraft_registration,
       last(airline_iata ORDER BY snapshot_ts) FILTER (airline_iata IS NOT NULL) AS airline_iata,
       last(origin_airport ORDER BY snapshot_ts) FILTER (origin_airport IS NOT NULL) AS origin_airport,
       last(destination_airport ORDER BY snapshot_ts) FILTER (destination_airport IS NOT NULL) AS destination_airport,
       min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen, count(*) AS observations,
       max(altitude) AS max_altitude, coalesce(max(km), 0) AS track_km
FROM observations LEFT JOIN lengths USING (flight_id)
WHERE flight_id IS NOT NULL
GROUP BY flight_id
