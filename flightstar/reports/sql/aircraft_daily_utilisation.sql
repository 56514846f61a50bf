-- Each aircraft's hours in the air per day.
-- uses: observations
WITH days AS (
    SELECT aircraft_registration, snapshot_ts::DATE AS snapshot_date,
           arg_min(aircraft_type, ingest_seq) AS aircraft_type,
           count(DISTINCT flight_id) AS flights, count(DISTINCT snapshot_ts) FILTER (onground = 0) / 2 AS airborne_hours
    FROM observations
    GROUP BY ALL
)
SELECT *, sum(airborne_hours) OVER (PARTITION BY aircraft_registration ORDER BY snapshot_date) AS cumulative_hours,
       rank() OVER (PARTITION BY snapshot_date, aircraft_type ORDER BY airborne_hours DESC) AS type_rank
FROM days
