-- Keys that the linked table lacks in the same folder.
WITH orphans (table_name, column_name, folder, key_value) AS (
    SELECT 'published_flights', 'origin_airport_id', folder, origin_airport_id
    FROM published_flights c ANTI JOIN published_airports p ON p.folder = c.folder AND p.id = c.origin_airport_id
    UNION ALL
    SELECT 'published_flights', 'destination_airport_id', folder, destination_airport_id
    FROM published_flights c ANTI JOIN published_airports p ON p.folder = c.folder AND p.id = c.destination_airport_id
    UNION ALL
    SELECT 'published_flights', 'aircraft_id', folder, aircraft_id
    FROM published_flights c ANTI JOIN published_aircrafts p ON p.folder = c.folder AND p.id = c.aircraft_id
    UNION ALL
    SELECT 'published_flights', 'datetimes_id', folder, datetimes_id
    FROM published_flights c ANTI JOIN published_datetimes p ON p.folder = c.folder AND p.id = c.datetimes_id
    UNION ALL
    SELECT 'published_aircrafts', 'airline_id', folder, airline_id
    FROM published_aircrafts c ANTI JOIN published_airlines p ON p.folder = c.folder AND p.id = c.airline_id
    UNION ALL
    SELECT 'published_aircrafts', 'id', folder, id
    FROM published_aircrafts c ANTI JOIN published_flights p ON p.folder = c.folder AND p.aircraft_id = c.id
)
SELECT *, count(*) AS row_count FROM orphans WHERE key_value IS NOT NULL GROUP BY ALL
