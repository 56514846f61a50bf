-- Streaming keeps the rows that batch cleaning does.
-- uses: observations
SELECT * EXCLUDE (aircraft_model, aircraft_country_id) FROM observations
