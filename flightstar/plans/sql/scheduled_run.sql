-- The published facts of the newest snapshot.
-- uses: feed_to_star
SELECT * FROM feed_to_star WHERE snapshot = (SELECT max(snapshot) FROM label_owners)
