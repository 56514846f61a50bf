-- The fewest legs and km from the busiest origin to each airport.
-- uses: routed_observations
WITH RECURSIVE routes AS (
    SELECT DISTINCT origin_airport, destination_airport, distance_km FROM routed_observations
), busiest AS (
    SELECT origin_airport AS hub FROM routed_observations GROUP BY hub ORDER BY count(*) DESC, hub LIMIT 1
), steps AS (
    SELECT hub, hub AS airport_iata, 0 AS legs, 0::DOUBLE AS km, true AS improved FROM busiest
    UNION ALL
    SELECT hub, airport_iata, min(legs), min(km), min(km) IS DISTINCT FROM min(old_km)
    FROM (SELECT hub, airport_iata, legs, km, km AS old_km FROM steps
          UNION ALL
          SELECT hub, destination_airport, legs + 1, km + distance_km, NULL
          FROM steps JOIN routes ON origin_airport = airport_iata)
    WHERE (SELECT bool_or(improved) FROM steps)
    GROUP BY hub, airport_iata
)
SELECT hub, airport_iata, min(legs) AS min_legs, min(km) AS min_km FROM steps GROUP BY ALL
