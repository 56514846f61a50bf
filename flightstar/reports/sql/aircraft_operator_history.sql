-- Each aircraft's runs of snapshots with one airline.
-- uses: observations
WITH sightings AS (
    SELECT DISTINCT ON (aircraft_registration, snapshot_ts) *
    FROM observations WHERE airline_iata IS NOT NULL ORDER BY ingest_seq
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY aircraft_registration ORDER BY snapshot_ts)
            - row_number() OVER (PARTITION BY aircraft_registration, airline_iata ORDER BY snapshot_ts) AS island
    FROM sightings
), periods AS (
    SELECT aircraft_registration, airline_iata, island, min(snapshot_ts) AS valid_from, count(*) AS snapshots
    FROM islands GROUP BY ALL
)
SELECT aircraft_registration, (row_number() OVER w)::INT AS version, airline_iata, valid_from,
       lead(valid_from) OVER w AS valid_to, valid_to IS NULL AS is_current, snapshots
FROM periods
WINDOW w AS (PARTITION BY aircraft_registration ORDER BY valid_from)
