-- The lines of the airline edition, by column name.
-- uses: edition_fields
SELECT line_seq,
       CASE WHEN len(fields) = len(header) THEN 'ok' ELSE 'malformed' END AS status,
       CASE WHEN status = 'ok' THEN fields[list_position(header, 'iata_code')] END AS iata_code,
       CASE WHEN status = 'ok' THEN fields[list_position(header, 'icao_code')] END AS icao_code,
       CASE WHEN status = 'ok' THEN fields[list_position(header, 'name')] END AS name,
       CASE WHEN status = 'ok' THEN fields[list_position(header, 'alias')] END AS alias
FROM edition_fields
WHERE file_name = 'airlines.csv'
