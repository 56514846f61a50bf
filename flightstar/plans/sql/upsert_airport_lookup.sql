-- The airport lookup after the CSV edition is merged into it.
-- uses: scan_airports_csv
WITH stored AS (
    SELECT DISTINCT ON (iata) * FROM airport_lookup WHERE iata IS NOT NULL
    ORDER BY (icao || airport || region_name || country_code) IS NULL OR isnan(latitude + longitude) IS NOT FALSE,
    lookup_seq
), edition AS (
    SELECT DISTINCT ON (iata) * FROM scan_airports_csv WHERE status = 'ok' AND iata IS NOT NULL ORDER BY line_seq
)
SELECT iata,
       coalesce(e.icao, s.icao) AS icao,
       coalesce(e.airport, s.airport) AS airport,
       coalesce(e.latitude, s.latitude) AS latitude,
       coalesce(e.longitude, s.longitude) AS longitude,
       coalesce(e.region_name, s.region_name) AS region_name,
       coalesce(e.country_code, s.country_code) AS country_code,
       CASE WHEN lookup_seq IS NULL THEN 'inserted'
            WHEN coalesce(e.icao, s.icao) IS DISTINCT FROM s.icao
              OR coalesce(e.airport, s.airport) IS DISTINCT FROM s.airport
              OR coalesce(e.latitude, s.latitude) IS DISTINCT FROM s.latitude
              OR coalesce(e.longitude, s.longitude) IS DISTINCT FROM s.longitude
              OR coalesce(e.region_name, s.region_name) IS DISTINCT FROM s.region_name
              OR coalesce(e.country_code, s.country_code) IS DISTINCT FROM s.country_code THEN 'updated'
            ELSE 'unchanged' END AS action
FROM stored s FULL JOIN edition e USING (iata)
