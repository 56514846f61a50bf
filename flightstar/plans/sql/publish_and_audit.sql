-- Each published snapshot's rows that break each declared constraint. CSV reads empty text back as null.
-- uses: label_owners, flights_fact
WITH checks (table_name, column_name, rule, max_length, parent_table, parent_column) AS (
    SELECT unnest(['flights_fact', 'airports_dim', 'datetimes_dim', 'airlines_dim', 'aircrafts_dim']), 'id',
           'primary_key', NULL, NULL, NULL
    UNION ALL SELECT 'airports_dim', unnest(['airport_name', 'airport_iata', 'airport_icao']),
                     'unique', NULL, NULL, NULL
    UNION ALL SELECT 'datetimes_dim', 'utc', 'unique', NULL, NULL, NULL
    UNION ALL SELECT 'airlines_dim', 'airline_iata', unnest(['unique', 'not_null']), NULL, NULL, NULL
    UNION ALL SELECT split_part(name, '_', 1) || 's_dim', name, 'length', most, NULL, NULL
    FROM (VALUES ('airline_iata', 2), ('airline_name', 128), ('airline_country', 128), ('airport_name', 128),
                 ('airport_iata', 3), ('airport_icao', 4), ('airport_region_name', 128), ('airport_country_code', 2),
                 ('aircraft_registration', 128), ('aircraft_model', 128), ('aircraft_code', 6),
                 ('aircraft_country_id', 2)) limits (name, most)
    UNION ALL SELECT child, key, 'foreign_key', NULL, parent, target
    FROM (VALUES ('flights_fact', 'origin_airport_id', 'airports_dim', 'id'),
                 ('flights_fact', 'destination_airport_id', 'airports_dim', 'id'),
                 ('flights_fact', 'aircraft_id', 'aircrafts_dim', 'id'),
                 ('flights_fact', 'datetimes_id', 'datetimes_dim', 'id'),
                 ('aircrafts_dim', 'airline_id', 'airlines_dim', 'id'),
                 ('aircrafts_dim', 'id', 'flights_fact', 'aircraft_id')) links (child, key, parent, target)
), aircraft AS (
    SELECT DISTINCT ON (snapshot_ts, aircraft_registration) aircrafts_dim.*, aircraft_country_id
    FROM aircrafts_dim JOIN observations USING (snapshot_ts, aircraft_registration) ORDER BY ingest_seq
), lines AS (
    SELECT snapshot_ts, 'flights_fact' AS table_name, to_json(f) AS line
    FROM (SELECT *, ingest_seq AS id FROM flights_fact) f
    UNION ALL SELECT snapshot_ts, 'airports_dim', to_json(airports_dim) FROM airports_dim
    UNION ALL SELECT snapshot_ts, 'datetimes_dim', to_json(datetimes_dim) FROM datetimes_dim
    UNION ALL SELECT snapshot_ts, 'airlines_dim', to_json(airlines_dim) FROM airlines_dim
    UNION ALL SELECT snapshot_ts, 'aircrafts_dim', to_json(aircraft) FROM aircraft
), cells AS (
    SELECT snapshot_ts, table_name, column_name, nullif(line ->> column_name, '') AS value, count(*) AS copies
    FROM lines JOIN (SELECT DISTINCT table_name, column_name FROM checks) USING (table_name)
    GROUP BY ALL
), judged AS (
    SELECT c.*, rule,
           CASE rule WHEN 'primary_key' THEN c.value IS NULL OR c.copies > 1
                     WHEN 'unique' THEN c.value IS NOT NULL AND c.copies > 1
                     WHEN 'not_null' THEN c.value IS NULL
                     WHEN 'length' THEN length(c.value) > max_length
                     ELSE c.value IS NOT NULL AND p.value IS NULL END AS bad
    FROM cells c JOIN checks k ON k.table_name = c.table_name AND k.column_name = c.column_name
    LEFT JOIN cells p ON p.snapshot_ts = c.snapshot_ts AND p.value = c.value
                     AND p.table_name = parent_table AND p.column_name = parent_column
)
SELECT snapshot, table_name, column_name, rule, coalesce(sum(copies), 0)::BIGINT AS checked_rows,
       coalesce(sum(copies) FILTER (bad), 0)::BIGINT AS bad_rows, min(value) FILTER (bad) AS example
FROM (FROM label_owners, checks) LEFT JOIN judged USING (snapshot_ts, table_name, column_name, rule)
GROUP BY ALL
