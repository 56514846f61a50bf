-- Streaming publishes what the batch job does.
-- uses: feed_to_star
SELECT * FROM feed_to_star
