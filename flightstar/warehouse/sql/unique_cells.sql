-- The values in the columns that are declared unique.
SELECT 'published_datetimes' AS table_name, 'utc' AS column_name, folder, line_no, utc::VARCHAR AS value
FROM published_datetimes
UNION ALL SELECT 'published_airports', 'airport_name', folder, line_no, airport_name FROM published_airports
UNION ALL SELECT 'published_airports', 'airport_iata', folder, line_no, airport_iata FROM published_airports
UNION ALL SELECT 'published_airports', 'airport_icao', folder, line_no, airport_icao FROM published_airports
UNION ALL SELECT 'published_airlines', 'airline_iata', folder, line_no, airline_iata FROM published_airlines
