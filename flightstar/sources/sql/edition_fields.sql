-- The fields of each data line of the CSV editions, beside those of its header.
WITH split AS (
    SELECT *, [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lookup_lines
)
SELECT line_seq, file_name, fields, first_value(fields) OVER file AS header
FROM split
WINDOW file AS (PARTITION BY file_name ORDER BY line_seq)
QUALIFY row_number() OVER file > 1 AND line_text <> ''
