-- Each line of the inbox's detail files. A malformed one names no flight.
-- uses: landed_lines = inbox_in_landing_order
SELECT line_seq AS detail_seq, try_strptime(split_part(file_path, '/', 2), '%Y-%m-%d %H:%M') AS snapshot_ts,
       nullif(line ->> 'flight_id', 'N/A') AS flight_id, nullif(line ->> 'payload', 'N/A') AS payload,
       if(line IS NULL, 'malformed', 'ok') AS line_status
FROM (SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END::JSON AS line
      FROM landed_lines)
WHERE regexp_full_match(file_path, 'details/\d{4}-\d\d-\d\d \d\d:\d\d/answers\.jsonl')
  AND line_text <> '' AND snapshot_ts IS NOT NULL
