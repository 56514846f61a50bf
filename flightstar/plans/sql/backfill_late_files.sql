-- The published facts once the late lines are part of the feed.
-- uses: collected_records = records_with_late_lines, feed_to_star
SELECT *, snapshot IN (SELECT snapshot FROM label_owners JOIN scan_feed_json USING (snapshot_ts) WHERE status = 'ok')
       AS rebuilt
FROM feed_to_star
