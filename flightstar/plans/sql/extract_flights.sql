-- The sixteen-field flight table.
-- uses: archive_raw_and_json
SELECT * EXCLUDE (vertical_speed, callsign, aircraft_age, status_text) FROM archive_raw_and_json
