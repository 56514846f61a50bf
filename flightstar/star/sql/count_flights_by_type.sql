-- Each snapshot's records per fleet type, and their total.
WITH requests AS (
    SELECT snapshot_ts, unnest(['E170', 'E75L', 'E75S', 'E190', 'E290', 'E195', 'E295', 'E135', 'E145'])
           AS aircraft_type
    FROM (SELECT DISTINCT snapshot_ts FROM flight_feed)
)
SELECT snapshot_ts, coalesce(aircraft_type, 'ALL') AS aircraft_type, count(ingest_seq) AS flights
FROM requests LEFT JOIN flight_feed USING (snapshot_ts, aircraft_type)
GROUP BY GROUPING SETS ((snapshot_ts, requests.aircraft_type), (snapshot_ts))
