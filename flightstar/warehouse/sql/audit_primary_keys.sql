-- Null and repeated keys per table and folder.
WITH keys AS (
    SELECT 'published_flights' AS table_name, folder, line_no AS key_value FROM published_flights
    UNION ALL SELECT 'published_aircrafts', folder, id FROM published_aircrafts
    UNION ALL SELECT 'published_airlines', folder, id FROM published_airlines
    UNION ALL SELECT 'published_airports', folder, id FROM published_airports
    UNION ALL SELECT 'published_datetimes', folder, id FROM published_datetimes
)
SELECT *, CASE WHEN key_value IS NULL THEN 'null' ELSE 'repeated' END AS violation, count(*) AS row_count
FROM keys
GROUP BY ALL
HAVING key_value IS NULL OR count(*) > 1
