-- Each folder's lines per table, and the complete folder a minute later if it lacks any.
WITH lines AS (
    SELECT 'flights' AS name, folder, line_no FROM published_flights
    UNION SELECT 'airports', folder, line_no FROM published_airports
    UNION SELECT 'datetimes', folder, line_no FROM published_datetimes
    UNION SELECT 'airlines', folder, line_no FROM published_airlines
    UNION SELECT 'aircrafts', folder, line_no FROM published_aircrafts
), folders AS (
    SELECT folder,
           count(*) FILTER (name = 'flights') AS flights,
           count(*) FILTER (name = 'airports') AS airports,
           count(*) FILTER (name = 'datetimes') AS datetimes,
           count(*) FILTER (name = 'airlines') AS airlines,
           count(*) FILTER (name = 'aircrafts') AS aircrafts,
           concat_ws(',', if(flights = 0, 'flights', NULL), if(airports = 0, 'airports', NULL),
                     if(datetimes = 0, 'datetimes', NULL), if(airlines = 0, 'airlines', NULL),
                     if(aircrafts = 0, 'aircrafts', NULL)) AS missing
    FROM lines
    GROUP BY folder
)
SELECT f.*, r.folder AS retry_folder,
       CASE WHEN f.missing = '' THEN 'complete' WHEN r.folder IS NULL THEN 'partial' ELSE 'superseded' END AS status
FROM folders f
LEFT JOIN folders r ON f.missing <> '' AND r.missing = '' AND regexp_full_match(f.folder, '\d{4}-\d\d-\d\d \d\d:\d\d')
    AND r.folder = strftime(try_strptime(f.folder, '%Y-%m-%d %H:%M') + INTERVAL 1 MINUTE, '%Y-%m-%d %H:%M')
