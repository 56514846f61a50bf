-- The published facts. Those of every date but the latest come from compacted files.
-- uses: feed_to_star
SELECT *, snapshot[:10] < (SELECT max(snapshot)[:10] FROM label_owners) AS compacted FROM feed_to_star
