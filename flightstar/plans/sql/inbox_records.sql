-- The feed records that the inbox's files hold.
-- uses: landed_lines = inbox_in_landing_order, scan_feed_json
SELECT line_seq AS ingest_seq, * EXCLUDE (line_seq, status) FROM scan_feed_json WHERE status = 'ok'
