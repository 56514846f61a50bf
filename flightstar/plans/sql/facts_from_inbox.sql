-- The published facts once every file of the inbox has been imported.
-- uses: collected_records = inbox_records, flight_details = inbox_answers, feed_to_star
SELECT * FROM feed_to_star
