-- Each airline's five routes with the most flights.
-- uses: routed_observations
WITH routes AS (
    SELECT airline_iata, origin_airport, destination_airport, origin_name, destination_name,
           count(DISTINCT flight_id) AS flights, count(DISTINCT aircraft_registration) AS aircraft, distance_km
    FROM routed_observations
    WHERE airline_iata IS NOT NULL
    GROUP BY ALL
)
SELECT airline_iata,
       row_number() OVER (PARTITION BY airline_iata ORDER BY flights DESC, origin_airport, destination_airport)::INT
           AS place,
       * EXCLUDE (airline_iata)
FROM routes
QUALIFY place <= 5
