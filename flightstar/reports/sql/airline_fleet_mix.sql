-- Each airline's aircraft per day and type.
-- uses: observations, airline_names
WITH fleets AS (
    SELECT snapshot_ts::DATE AS snapshot_date, airline_iata, airline_name,
           count(DISTINCT aircraft_registration) AS aircraft,
           count(DISTINCT aircraft_registration) FILTER (aircraft_type = 'E170') AS e170,
           count(DISTINCT aircraft_registration) FILTER (aircraft_type = 'E75L') AS e75l,
           count(DISTINCT aircraft_registration) FILTER (aircraft_type = 'E75S') AS e75s,
           count(DISTINCT aircraft_registration) FILTER (aircraft_type = 'E190') AS e190,
           count(DISTINCT aircraft_registration) FILTER (aircraft_type = 'E290') AS e290,
           count(DISTINCT aircraft_registration) FILTER (aircraft_type = 'E195') AS e195,
           count(DISTINCT aircraft_registration) FILTER (aircraft_type = 'E295') AS e295,
           count(DISTINCT aircraft_registration) FILTER (aircraft_type = 'E135') AS e135,
           count(DISTINCT aircraft_registration) FILTER (aircraft_type = 'E145') AS e145
    FROM observations LEFT JOIN airline_names USING (airline_iata)
    WHERE airline_iata IS NOT NULL
    GROUP BY ALL
)
SELECT *, aircraft / sum(aircraft) OVER (PARTITION BY snapshot_date) AS share FROM fleets
