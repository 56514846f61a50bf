-- The lines that go with the airports that the lookup no longer lists.
WITH delisted AS (
    SELECT * FROM published_airports ANTI JOIN airport_lookup ON iata = airport_iata WHERE airport_iata IS NOT NULL
), facts AS (
    SELECT *, CASE WHEN EXISTS (FROM delisted d WHERE d.folder = f.folder AND d.id = origin_airport_id) THEN 'origin'
                   WHEN EXISTS (FROM delisted d WHERE d.folder = f.folder AND d.id = destination_airport_id)
                       THEN 'destination'
              END AS cause
    FROM published_flights f
)
SELECT 'published_airports' AS table_name, folder, line_no, 'delisted' AS cause FROM delisted
UNION
SELECT 'published_flights', folder, line_no, cause FROM facts WHERE cause IS NOT NULL
UNION
SELECT 'published_aircrafts', folder, line_no, 'no_fact_left'
FROM published_aircrafts a
WHERE EXISTS (FROM facts f WHERE f.folder = a.folder AND f.aircraft_id = a.id AND cause IS NOT NULL)
  AND NOT EXISTS (FROM facts f WHERE f.folder = a.folder AND f.aircraft_id = a.id AND cause IS NULL)
