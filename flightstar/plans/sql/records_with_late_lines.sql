-- The feed with the accepted late lines after its last record.
-- uses: scan_feed_json
SELECT * FROM flight_feed
UNION ALL BY NAME
SELECT * EXCLUDE (line_seq, status),
       (SELECT coalesce(max(ingest_seq), 0) FROM flight_feed) + row_number() OVER (ORDER BY line_seq) AS ingest_seq
FROM scan_feed_json
WHERE status = 'ok'
