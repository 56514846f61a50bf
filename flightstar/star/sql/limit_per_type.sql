-- The first records of each request, under two caps.
WITH ranked AS (
    SELECT snapshot_ts, aircraft_type, ingest_seq, id AS flight_id,
           row_number() OVER (PARTITION BY snapshot_ts, aircraft_type ORDER BY ingest_seq)::INT AS place,
           count(*) OVER (PARTITION BY snapshot_ts, aircraft_type) AS offered
    FROM flight_feed
    WHERE aircraft_type IN ('E170', 'E75L', 'E75S', 'E190', 'E290', 'E195', 'E295', 'E135', 'E145')
)
SELECT 1500 AS cap, * FROM ranked WHERE place <= 1500
UNION ALL
SELECT 50, * FROM ranked WHERE place <= 50
