-- Values that repeat within a folder.
-- uses: unique_cells
SELECT table_name, column_name, folder, value, count(*) AS row_count, min(line_no) AS first_line
FROM unique_cells
WHERE value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
