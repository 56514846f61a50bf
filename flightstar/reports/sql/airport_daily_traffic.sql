-- Each known airport's flights, airlines and busiest snapshot per day.
-- uses: observations, known_airports
WITH touches AS (
    SELECT iata AS airport_iata, snapshot_ts::DATE AS snapshot_date, airport AS airport_name, f.*
    FROM observations f JOIN known_airports ON iata = origin_airport
    UNION
    SELECT iata, snapshot_ts::DATE, airport, f.* FROM observations f JOIN known_airports ON iata = destination_airport
)
SELECT airport_iata, snapshot_date, airport_name,
       count(DISTINCT flight_id) FILTER (origin_airport = airport_iata) AS outbound,
       count(DISTINCT flight_id) FILTER (destination_airport = airport_iata) AS inbound,
       count(DISTINCT airline_iata) AS airlines,
       max(together) AS peak_flights, first(snapshot_ts ORDER BY together DESC, snapshot_ts) AS peak_ts
FROM (SELECT *, count(*) OVER (PARTITION BY airport_iata, snapshot_ts) AS together FROM touches)
GROUP BY ALL
