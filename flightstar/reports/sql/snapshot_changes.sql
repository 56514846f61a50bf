-- The flights that changed since the snapshot before.
-- uses: observations
WITH steps AS (
    SELECT snapshot_ts, lag(snapshot_ts) OVER w AS previous_ts, lead(snapshot_ts) OVER w AS next_ts
    FROM (SELECT DISTINCT snapshot_ts FROM flight_feed)
    WINDOW w AS (ORDER BY snapshot_ts)
), flights AS (
    SELECT * FROM observations JOIN steps USING (snapshot_ts) WHERE flight_id IS NOT NULL
)
SELECT f.snapshot_ts, f.previous_ts, f.flight_id,
       CASE WHEN p.flight_id IS NULL THEN 'appeared'
            WHEN p.onground = 1 AND f.onground = 0 THEN 'took_off'
            WHEN p.onground = 0 AND f.onground = 1 THEN 'landed' END AS change,
       f.aircraft_registration, f.airline_iata
FROM flights f LEFT JOIN flights p ON p.snapshot_ts = f.previous_ts AND p.flight_id = f.flight_id
WHERE f.previous_ts IS NOT NULL AND change IS NOT NULL
UNION ALL
SELECT next_ts, snapshot_ts, flight_id, 'vanished', aircraft_registration, airline_iata
FROM flights f ANTI JOIN flights n ON n.snapshot_ts = f.next_ts AND n.flight_id = f.flight_id
WHERE next_ts IS NOT NULL
