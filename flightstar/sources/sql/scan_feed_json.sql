-- The status and typed members of each line of the landed feed files.
WITH lines AS (
    SELECT line_seq,
           try_strptime(split_part(file_path, '/', 2), '%Y-%m-%d %H:%M') AS snapshot_ts,
           split_part(file_path, '/', 3)[:-7] AS aircraft_type,
           CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END::JSON AS object
    FROM landed_lines
    WHERE regexp_full_match(file_path, 'feed/\d{4}-\d\d-\d\d \d\d:\d\d/[^/]+\.jsonl') AND line_text <> ''
), numbers AS (
    SELECT line_seq, member, json_type(object, member) AS kind, object ->> member AS text
    FROM (SELECT *, unnest(['heading', 'altitude', 'ground_speed', 'on_ground', 'vertical_speed', 'time',
                            'latitude', 'longitude']) AS member FROM lines)
), misfits AS (
    SELECT DISTINCT line_seq, true AS misfit FROM numbers
    WHERE text <> 'N/A' AND NOT CASE WHEN member IN ('latitude', 'longitude')
        THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                     WHEN member = 'time'
                                         THEN kind LIKE '%BIGINT' AND try_cast(text AS BIGINT) IS NOT NULL
                                     ELSE kind LIKE '%BIGINT' AND try_cast(text AS INT) IS NOT NULL END
), checked AS (
    SELECT line_seq, snapshot_ts, aircraft_type,
           CASE WHEN object IS NULL THEN 'malformed' WHEN misfit THEN 'bad_type' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN object END AS record
    FROM lines LEFT JOIN misfits USING (line_seq)
    WHERE snapshot_ts IS NOT NULL
)
SELECT line_seq, snapshot_ts, aircraft_type, status,
       nullif(record ->> 'id', 'N/A') AS id,
       nullif(record ->> 'heading', 'N/A')::INT AS heading,
       nullif(record ->> 'altitude', 'N/A')::INT AS altitude,
       nullif(record ->> 'ground_speed', 'N/A')::INT AS ground_speed,
       nullif(record ->> 'origin_airport_iata', 'N/A') AS origin_airport_iata,
       nullif(record ->> 'destination_airport_iata', 'N/A') AS destination_airport_iata,
       nullif(record ->> 'airline_iata', 'N/A') AS airline_iata,
       nullif(record ->> 'on_ground', 'N/A')::INT AS on_ground,
       nullif(record ->> 'latitude', 'N/A')::DOUBLE AS latitude,
       nullif(record ->> 'longitude', 'N/A')::DOUBLE AS longitude,
       nullif(record ->> 'registration', 'N/A') AS registration,
       nullif(record ->> 'aircraft_code', 'N/A') AS aircraft_code,
       nullif(record ->> 'time', 'N/A')::BIGINT AS time,
       nullif(record ->> 'vertical_speed', 'N/A')::INT AS vertical_speed,
       nullif(record ->> 'callsign', 'N/A') AS callsign
FROM checked
