-- The least airport that chains of routes join to each airport.
-- uses: routed_observations
WITH RECURSIVE links AS (
    SELECT origin_airport AS airport_iata, destination_airport AS other FROM routed_observations
    UNION SELECT destination_airport, origin_airport FROM routed_observations
), reached AS (
    SELECT airport_iata, airport_iata AS label FROM links
    UNION
    SELECT other, label FROM reached JOIN links USING (airport_iata) WHERE label < other
)
SELECT airport_iata, component, count(*) OVER (PARTITION BY component) AS component_airports, neighbours
FROM (SELECT airport_iata, min(label) AS component FROM reached GROUP BY ALL)
JOIN (SELECT airport_iata, count(*) AS neighbours FROM links GROUP BY ALL) USING (airport_iata)
