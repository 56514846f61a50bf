-- The earliest arrival at each airport over all journeys from the busiest origin.
-- uses: flight_tracks
WITH RECURSIVE flights AS (
    FROM flight_tracks WHERE origin_airport <> '' AND destination_airport <> ''
        AND origin_airport <> destination_airport
), busiest AS (
    SELECT origin_airport AS hub FROM flights GROUP BY hub ORDER BY count(*) DESC, hub LIMIT 1
), journeys AS (
    SELECT hub, destination_airport AS airport_iata, last_seen AS arrival, true AS direct
    FROM flights JOIN busiest ON origin_airport = hub
    UNION
    SELECT hub, destination_airport, last_seen, false
    FROM journeys JOIN flights ON origin_airport = airport_iata AND first_seen >= arrival + INTERVAL 30 MINUTES
)
SELECT hub, airport_iata, min(arrival) AS earliest_arrival, min(arrival) FILTER (direct) AS direct_arrival
FROM journeys
WHERE airport_iata <> hub
GROUP BY ALL
