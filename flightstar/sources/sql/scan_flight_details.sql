-- The status and typed members of each answer.
-- uses: detail_objects
SELECT detail_seq, snapshot_ts, flight_id,
       CASE WHEN coalesce(payload, '') = '' THEN 'missing' WHEN object IS NULL THEN 'malformed' ELSE 'ok' END AS status,
       nullif(object ->> 'aircraft_model', 'N/A') AS aircraft_model,
       nullif(object ->> 'aircraft_country_id', 'N/A') AS aircraft_country_id,
       CASE WHEN json_type(object, 'aircraft_age') LIKE '%BIGINT' THEN try_cast(object ->> 'aircraft_age' AS INT) END
           AS aircraft_age,
       nullif(object ->> 'status_text', 'N/A') AS status_text
FROM detail_objects
