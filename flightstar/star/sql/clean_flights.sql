-- The observations, numbered within their snapshot.
-- uses: observations
SELECT *, row_number() OVER (PARTITION BY snapshot_ts ORDER BY ingest_seq) - 1 AS row_no FROM observations
