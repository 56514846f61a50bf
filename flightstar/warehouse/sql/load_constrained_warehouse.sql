-- The first constraint that each line breaks.
-- uses: unique_cells, audit_lengths
WITH dimensions AS (
    SELECT 'published_aircrafts' AS table_name, folder, line_no, id, airline_id FROM published_aircrafts
    UNION SELECT 'published_airports', folder, line_no, id, NULL FROM published_airports
    UNION SELECT 'published_datetimes', folder, line_no, id, NULL FROM published_datetimes
    UNION SELECT 'published_airlines', folder, line_no, id, NULL FROM published_airlines
), breaches (table_name, folder, line_no, rank, verdict) AS (
    SELECT table_name, folder, line_no, 1, 'primary_key' FROM dimensions
    QUALIFY id IS NULL OR line_no > min(line_no) OVER (PARTITION BY table_name, folder, id)
    UNION ALL
    SELECT 'published_airlines', folder, line_no, 2, 'not_null' FROM published_airlines WHERE airline_iata IS NULL
    UNION ALL
    SELECT table_name, folder, line_no, 3, 'unique' FROM unique_cells WHERE value IS NOT NULL
    QUALIFY line_no > min(line_no) OVER (PARTITION BY column_name, folder, value)
    UNION ALL
    SELECT table_name, folder, line_no, 4, 'length' FROM audit_lengths
), own AS (
    SELECT d.*, arg_min(verdict, rank) AS breach
    FROM dimensions d LEFT JOIN breaches USING (table_name, folder, line_no)
    GROUP BY ALL
), linked AS (
    SELECT d.*, coalesce(d.breach, if(d.airline_id IS NOT NULL AND l.id IS NULL, 'foreign_key', 'accepted')) AS verdict
    FROM own d
    LEFT JOIN own l ON l.table_name = 'published_airlines' AND l.breach IS NULL AND l.folder = d.folder
        AND l.id = d.airline_id
), fact_keys AS (
    SELECT folder, line_no,
           unnest(['published_airports', 'published_airports', 'published_aircrafts', 'published_datetimes'])
               AS table_name,
           unnest([origin_airport_id, destination_airport_id, aircraft_id, datetimes_id]) AS id
    FROM published_flights
)
SELECT table_name, folder, line_no, verdict FROM linked
UNION ALL
SELECT 'published_flights', folder, k.line_no,
       if(bool_or(k.id IS NOT NULL AND verdict IS DISTINCT FROM 'accepted'), 'foreign_key', 'accepted')
FROM fact_keys k LEFT JOIN (FROM linked WHERE verdict = 'accepted') USING (table_name, folder, id)
GROUP BY folder, k.line_no
