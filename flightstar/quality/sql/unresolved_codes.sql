-- The codes in use that the lookups don't describe.
-- uses: observations, airline_names, known_airports
WITH used AS (
    SELECT 'airline' AS kind, airline_iata AS code, snapshot_ts FROM observations
    UNION ALL SELECT 'airport', unnest([origin_airport, destination_airport]), snapshot_ts FROM observations
), listed AS (
    SELECT 'airline' AS kind, iata_code AS code FROM airline_lookup UNION SELECT 'airport', iata FROM airport_lookup
), resolved AS (
    SELECT 'airline' AS kind, airline_iata AS code FROM airline_names WHERE airline_name IS NOT NULL
    UNION SELECT 'airport', iata FROM known_airports
)
SELECT u.kind, u.code, if(l.code IS NULL, 'unknown', 'incomplete') AS reason, count(*) AS uses,
       min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen, s.code AS suggestion
FROM used u
ANTI JOIN resolved r ON r.kind = u.kind AND r.code = u.code
LEFT JOIN listed l ON l.kind = u.kind AND l.code = u.code
LEFT JOIN resolved s ON s.kind = u.kind
    AND s.code = translate(trim(u.code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE u.code IS NOT NULL
GROUP BY ALL
