-- Each snapshot's flights by the status of their first answer, and its answers that were of no use.
-- uses: extract_flights, scan_flight_details
WITH flights AS (
    SELECT DISTINCT snapshot_ts, flight_id FROM extract_flights WHERE flight_id IS NOT NULL
), outcomes (snapshot_ts, outcome) AS (
    SELECT snapshot_ts, 'unanswered' FROM flights ANTI JOIN scan_flight_details USING (snapshot_ts, flight_id)
    UNION ALL
    SELECT snapshot_ts, 'stray' FROM scan_flight_details ANTI JOIN flights USING (snapshot_ts, flight_id)
    UNION ALL
    SELECT snapshot_ts, if(detail_seq = min(detail_seq) OVER (PARTITION BY snapshot_ts, flight_id), status, 'repeated')
    FROM scan_flight_details JOIN flights USING (snapshot_ts, flight_id)
)
SELECT snapshot_ts,
       count(*) FILTER (outcome NOT IN ('stray', 'repeated')) AS flights,
       count(*) FILTER (outcome = 'ok') AS readable,
       count(*) FILTER (outcome = 'missing') AS missing,
       count(*) FILTER (outcome = 'malformed') AS malformed,
       count(*) FILTER (outcome = 'unanswered') AS unanswered,
       count(*) FILTER (outcome = 'repeated') AS repeated_answers,
       count(*) FILTER (outcome = 'stray') AS stray_answers
FROM outcomes
GROUP BY snapshot_ts
