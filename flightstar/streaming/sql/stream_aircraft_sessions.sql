-- Each aircraft's runs of observations at most three hours apart.
-- uses: observations
WITH gaps AS (
    SELECT *, snapshot_ts > lag(snapshot_ts) OVER (PARTITION BY aircraft_registration ORDER BY snapshot_ts)
           + INTERVAL 3 HOURS
                  AS rested
    FROM observations
), spells AS (
    SELECT *, count(*) FILTER (rested) OVER (PARTITION BY aircraft_registration ORDER BY snapshot_ts) AS spell FROM gaps
)
SELECT aircraft_registration, min(snapshot_ts) AS session_start, max(snapshot_ts) AS session_end,
       count(*) AS observations, count(*) FILTER (onground = 0) AS airborne, count(DISTINCT flight_id) AS flights
FROM spells
GROUP BY aircraft_registration, spell
