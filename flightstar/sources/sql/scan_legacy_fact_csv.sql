-- The status and typed fields of each data line of the landed fact files.
WITH lines AS (
    SELECT line_seq, split_part(file_path, '/', 2) AS folder, string_split(line_text, ',') AS fields
    FROM landed_lines
    WHERE regexp_full_match(file_path, 'transformed_data/[^/]+/flights_fact\.csv')
    QUALIFY line_seq > min(line_seq) OVER (PARTITION BY file_path) AND line_text <> ''
), typed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(f, '-?\d+(\.0)?') THEN try_cast(f AS INT) END FOR f IN fields[1:4]] AS measures,
           [CASE WHEN regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(f AS DOUBLE) END
            FOR f IN fields[5:6]] AS coordinates,
           [CASE WHEN regexp_full_match(f, '-?\d+(\.0)?') THEN try_cast(f AS BIGINT) END FOR f IN fields[7:10]] AS ids
    FROM lines
)
SELECT line_seq, folder,
       CASE WHEN len(fields) <> 10 THEN 'malformed'
            WHEN list_count(measures) + list_count(coordinates) + list_count(ids) < len([f FOR f IN fields IF f <> ''])
                THEN 'bad_number'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN measures[1] END AS heading,
       CASE WHEN status = 'ok' THEN measures[2] END AS altitude,
       CASE WHEN status = 'ok' THEN measures[3] END AS ground_speed,
       CASE WHEN status = 'ok' THEN measures[4] END AS onground,
       CASE WHEN status = 'ok' THEN coordinates[1] END AS latitude,
       CASE WHEN status = 'ok' THEN coordinates[2] END AS longitude,
       CASE WHEN status = 'ok' THEN ids[1] END AS origin_airport_id,
       CASE WHEN status = 'ok' THEN ids[2] END AS destination_airport_id,
       CASE WHEN status = 'ok' THEN ids[3] END AS aircraft_id,
       CASE WHEN status = 'ok' THEN ids[4] END AS datetimes_id
FROM typed
