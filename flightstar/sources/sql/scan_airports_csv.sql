-- The lines of the airport edition, by column name and with typed coordinates.
-- uses: edition_fields
SELECT line_seq,
       CASE WHEN len(fields) <> len(header) THEN 'malformed'
            WHEN list_bool_or([NOT regexp_full_match(fields[list_position(header, name)],
                '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                               FOR name IN ['latitude', 'longitude']]) THEN 'bad_number'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN fields[list_position(header, 'iata')] END AS iata,
       CASE WHEN status = 'ok' THEN fields[list_position(header, 'icao')] END AS icao,
       CASE WHEN status = 'ok' THEN fields[list_position(header, 'airport')] END AS airport,
       CASE WHEN status = 'ok' THEN fields[list_position(header, 'latitude')] END::DOUBLE AS latitude,
       CASE WHEN status = 'ok' THEN fields[list_position(header, 'longitude')] END::DOUBLE AS longitude,
       CASE WHEN status = 'ok' THEN fields[list_position(header, 'region_name')] END AS region_name,
       CASE WHEN status = 'ok' THEN fields[list_position(header, 'country_code')] END AS country_code
FROM edition_fields
WHERE file_name = 'airports.csv'
