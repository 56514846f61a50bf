-- The published airports that the merged airport list adds, changes or renumbers.
-- uses: label_owners, airports_dim, upsert_airport_lookup
WITH corrected AS (
    FROM upsert_airport_lookup WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
), used AS (
    SELECT snapshot_ts, iata, min((role, ingest_seq)) AS first_use,
           count(*) FILTER (role = 0) AS origin_facts, count(*) FILTER (role = 1) AS destination_facts
    FROM (SELECT *, unnest([origin_airport, destination_airport]) AS iata, unnest([0, 1]) AS role FROM observations)
    GROUP BY ALL
), restated AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_ts ORDER BY first_use) - 1 AS new_id
    FROM used JOIN corrected USING (iata) JOIN label_owners USING (snapshot_ts)
)
SELECT snapshot, nullif(iata, '') AS airport_iata,
       CASE WHEN id IS NULL THEN 'added'
            WHEN (airport, icao, latitude, longitude, region_name, country_code) <> (airport_name, airport_icao,
                 airport_latitude, airport_longitude, airport_region_name, airport_country_code) THEN 'changed'
            ELSE 'renumbered' END AS change,
       id AS old_id, new_id, nullif(airport, '') AS airport_name, origin_facts, destination_facts
FROM restated r LEFT JOIN airports_dim o ON o.snapshot_ts = r.snapshot_ts AND o.airport_iata = iata
WHERE change <> 'renumbered' OR id <> new_id
