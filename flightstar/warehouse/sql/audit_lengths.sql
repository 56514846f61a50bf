-- Text that is longer than declared.
WITH limits (column_name, max_length) AS (
    VALUES ('aircraft_registration', 128), ('aircraft_model', 128), ('aircraft_code', 6),
           ('airport_name', 128), ('airport_iata', 3), ('airport_icao', 4), ('airport_region_name', 128),
           ('airport_country_code', 2), ('airline_iata', 2), ('airline_name', 128)
), lines AS (
    SELECT 'published_aircrafts' AS table_name, * FROM published_aircrafts
    UNION ALL BY NAME SELECT 'published_airports' AS table_name, * FROM published_airports
    UNION ALL BY NAME SELECT 'published_airlines' AS table_name, * FROM published_airlines
), cells AS (
    UNPIVOT lines ON COLUMNS('^air')::VARCHAR INTO NAME column_name VALUE value
)
SELECT DISTINCT table_name, folder, line_no, column_name, value, length(value)::INT AS actual_length, max_length
FROM cells JOIN limits USING (column_name)
WHERE length(value) > max_length
