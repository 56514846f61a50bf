-- The inbox's lines, numbered by the landing of their file and then by their place in it.
SELECT row_number() OVER (ORDER BY landed, line_seq) AS line_seq, file_path, line_text,
       row_number() OVER (PARTITION BY file_path ORDER BY line_seq) AS line_no
FROM (SELECT *, min(line_seq) OVER (PARTITION BY file_path) AS landed FROM inbox_lines)
