-- The snapshot that is published under each label.
-- uses: collected_records
SELECT strftime(snapshot_ts, '%Y-%m-%d %H:%M') AS snapshot, max(snapshot_ts) AS snapshot_ts
FROM collected_records GROUP BY 1
