-- Each distinct answer, with its payload as JSON if that is one whole object.
SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END::JSON AS object
FROM (SELECT DISTINCT * FROM flight_details)
