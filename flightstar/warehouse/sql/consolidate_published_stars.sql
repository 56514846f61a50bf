-- The facts of complete folders, with ids that all folders share.
-- uses: star_join, complete_folders
WITH appearances AS (
    SELECT 'airport' AS kind, folder, line_no, airport_iata AS code, airport_name AS name FROM published_airports
    UNION ALL SELECT 'aircraft', folder, line_no, aircraft_registration, NULL FROM published_aircrafts
    UNION ALL SELECT 'airline', folder, line_no, airline_iata, NULL FROM published_airlines
    UNION ALL SELECT 'second', folder, line_no, utc::VARCHAR, NULL FROM published_datetimes
), shared AS (
    SELECT kind, code, last(name ORDER BY folder, line_no) AS name,
           row_number() OVER (PARTITION BY kind ORDER BY min((folder, line_no))) - 1 AS id
    FROM appearances SEMI JOIN complete_folders USING (folder)
    WHERE code IS NOT NULL
    GROUP BY kind, code
)
SELECT folder, line_no, o.id AS origin_airport_id, d.id AS destination_airport_id, a.id AS aircraft_id,
       l.id AS airline_id, t.id AS datetimes_id, o.name AS origin_name, aircraft_registration
FROM star_join SEMI JOIN complete_folders USING (folder)
LEFT JOIN shared o ON o.kind = 'airport' AND o.code = origin_iata
LEFT JOIN shared d ON d.kind = 'airport' AND d.code = destination_iata
LEFT JOIN shared a ON a.kind = 'aircraft' AND a.code = aircraft_registration
LEFT JOIN shared l ON l.kind = 'airline' AND l.code = airline_iata
LEFT JOIN shared t ON t.kind = 'second' AND t.code = utc::VARCHAR
