-- The airline lookup after the CSV edition is merged into it.
-- uses: scan_airlines_csv
WITH stored AS (
    SELECT DISTINCT ON (iata_code) * FROM airline_lookup WHERE iata_code IS NOT NULL ORDER BY lookup_seq
), edition AS (
    SELECT DISTINCT ON (iata_code) * FROM scan_airlines_csv WHERE iata_code IS NOT NULL ORDER BY line_seq
)
SELECT iata_code,
       coalesce(e.icao_code, s.icao_code) AS icao_code,
       coalesce(e.name, s.name) AS name,
       coalesce(e.alias, s.alias) AS alias,
       CASE WHEN lookup_seq IS NULL THEN 'inserted'
            WHEN coalesce(e.icao_code, s.icao_code) IS DISTINCT FROM s.icao_code
              OR coalesce(e.name, s.name) IS DISTINCT FROM s.name
              OR coalesce(e.alias, s.alias) IS DISTINCT FROM s.alias THEN 'updated'
            ELSE 'unchanged' END AS action
FROM stored s FULL JOIN edition e USING (iata_code)
