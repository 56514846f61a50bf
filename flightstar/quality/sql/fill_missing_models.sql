-- Each observation with its own model, or the aircraft's closest earlier or later one.
-- uses: observations
WITH sightings AS (
    SELECT *, CASE WHEN aircraft_model IS NOT NULL THEN {'model': aircraft_model, 'seen': snapshot_ts} END AS own
    FROM observations
), around AS (
    SELECT *, lag(own IGNORE NULLS) OVER w AS earlier, lead(own IGNORE NULLS) OVER w AS later
    FROM sightings
    WINDOW w AS (PARTITION BY aircraft_registration ORDER BY snapshot_ts, ingest_seq)
)
SELECT snapshot_ts, ingest_seq, aircraft_registration,
       coalesce(own.model, earlier.model, later.model) AS aircraft_model,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN earlier IS NOT NULL THEN 'earlier' WHEN later IS NOT NULL THEN 'later'
            ELSE 'none' END AS source,
       coalesce(own.seen, earlier.seen, later.seen) AS model_snapshot_ts
FROM around
