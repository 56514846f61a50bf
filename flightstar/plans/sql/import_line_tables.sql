-- What becomes of each line of the feed, detail, lookup and export files, and of each zone.
-- uses: inbox_answers, scan_feed_json, scan_airlines_csv, scan_airports_csv
WITH layouts (name, table_name, names) AS (
    VALUES ('flights_fact', 'published_flights', 'heading,altitude,ground_speed,onground,latitude,longitude,'
               || 'origin_airport_id,destination_airport_id,aircraft_id,datetimes_id'),
           ('airports_dim', 'published_airports', 'airport_name,airport_iata,airport_icao,airport_latitude,'
               || 'airport_longitude,airport_region_name,airport_country_code,id'),
           ('datetimes_dim', 'published_datetimes', 'utc,year,month,day,hour,minute,second,id'),
           ('airlines_dim', 'published_airlines', 'airline_name,airline_iata,id'),
           ('aircrafts_dim', 'published_aircrafts', 'id,aircraft_registration,aircraft_model,aircraft_code,airline_id')
), exported AS (
    SELECT *, row_number() OVER file AS line_no, first_value(fields) OVER file AS header
    FROM (SELECT *, [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
                     FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
          FROM export_lines JOIN layouts ON name = regexp_extract(file_path, '^transformed_data/[^/]+/(\w+)\.csv$', 1))
    WINDOW file AS (PARTITION BY file_path ORDER BY line_seq)
    QUALIFY line_no > 1 AND line_text <> ''
), cells AS (
    SELECT *, fields[list_position(header, column_name)] AS field,
           regexp_extract(field, '^(-?\d+)(\.0)?$', 1) AS digits,
           CASE WHEN regexp_matches(column_name, '(name|iata|icao|code|registration|model)$') THEN field
                WHEN column_name LIKE '%itude' AND column_name <> 'altitude'
                    THEN nullif(regexp_extract(field, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), '')
                WHEN regexp_matches(column_name, '(id|utc)$') THEN try_cast(digits AS BIGINT)::VARCHAR
                ELSE try_cast(digits AS INT)::VARCHAR END AS value
    FROM (SELECT *, unnest(string_split(names, ',')) AS column_name,
                 generate_subscripts(string_split(names, ','), 1) AS place
          FROM exported)
), lookups AS (
    SELECT line_seq, file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_seq) AS line_no
    FROM lookup_lines
), zone_files AS (
    SELECT file_name, CASE WHEN json_valid(file_text) AND regexp_matches(file_text, '^\s*\{') THEN file_text END AS tree
    FROM zone_file
), zones AS (
    WITH RECURSIVE nested AS (
        SELECT file_name, key AS zone_path, value AS zone FROM zone_files, json_each(tree)
        UNION ALL
        SELECT file_name, zone_path || '/' || key, value
        FROM nested, json_each(zone -> 'subzones') WHERE key IS NOT NULL
    )
    FROM nested
), lines (table_name, file_path, line_no, status, snapshot_ts, latitude, longitude, rest) AS (
    SELECT 'flight_feed', file_path, line_no, status, snapshot_ts, latitude, longitude,
           [aircraft_type, id, heading::VARCHAR, altitude::VARCHAR, ground_speed::VARCHAR, origin_airport_iata,
            destination_airport_iata, airline_iata, on_ground::VARCHAR, registration, aircraft_code, time::VARCHAR,
            vertical_speed::VARCHAR, callsign]
    FROM scan_feed_json JOIN landed_lines USING (line_seq)
    UNION ALL
    SELECT 'flight_details', file_path, line_no, line_status, snapshot_ts, NULL, NULL, [flight_id, payload]
    FROM inbox_answers JOIN landed_lines ON line_seq = detail_seq
    UNION ALL
    SELECT 'airline_lookup', file_name, line_no, status, NULL, NULL, NULL, [iata_code, icao_code, name, alias]
    FROM scan_airlines_csv JOIN lookups USING (line_seq)
    UNION ALL
    SELECT 'airport_lookup', file_name, line_no, status, NULL, latitude, longitude,
           [iata, icao, airport, region_name, country_code]
    FROM scan_airports_csv JOIN lookups USING (line_seq)
    UNION ALL
    SELECT table_name, file_path, line_no,
           CASE WHEN bool_or(len(fields) <> len(header)) THEN 'malformed'
                WHEN count(value) < count(field) THEN 'bad_number' ELSE 'ok' END,
           NULL, (max(value) FILTER (column_name LIKE '%latitude'))::DOUBLE,
           (max(value) FILTER (column_name LIKE '%longitude'))::DOUBLE,
           [split_part(file_path, '/', 2)]
               || list(value ORDER BY place) FILTER (NOT regexp_matches(column_name, '(latitude|longitude)$'))
    FROM cells GROUP BY table_name, file_path, line_no
    UNION ALL
    SELECT 'zone_tree', file_name, NULL, 'ok', NULL, (zone ->> 'tl_y')::DOUBLE, (zone ->> 'tl_x')::DOUBLE, [zone_path]
    FROM zones
    UNION ALL
    SELECT 'zone_tree', file_name, NULL, 'malformed', NULL, NULL, NULL, NULL FROM zone_files WHERE tree IS NULL
)
SELECT table_name, file_path, line_no, status, if(status = 'ok', snapshot_ts, NULL) AS snapshot_ts,
       if(status = 'ok', latitude, NULL) AS latitude, if(status = 'ok', longitude, NULL) AS longitude,
       if(status = 'ok', array_to_string([coalesce(value, '') FOR value IN rest], '|'), NULL) AS content
FROM lines
