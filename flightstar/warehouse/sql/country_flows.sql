-- Monthly sightings between countries.
-- uses: star_join, complete_folders
WITH flows AS (
    SELECT year, month, origin_country, destination_country, origin_country = destination_country AS domestic,
           count(*) AS sightings, count(DISTINCT aircraft_registration) AS aircraft
    FROM star_join SEMI JOIN complete_folders USING (folder)
    WHERE year IS NOT NULL AND month IS NOT NULL AND origin_country IS NOT NULL AND destination_country IS NOT NULL
    GROUP BY ALL
)
SELECT f.*, f.sightings / sum(f.sightings) OVER (PARTITION BY f.year, f.month, f.origin_country) AS share,
       f.sightings - coalesce(p.sightings, 0) AS change
FROM flows f
LEFT JOIN flows p ON p.origin_country = f.origin_country AND p.destination_country = f.destination_country
    AND p.year = if(f.month = 1, f.year - 1, f.year) AND p.month = if(f.month = 1, 12, f.month - 1)
