-- The top-level zones that hold only one of a flight's two consecutive positions.
-- uses: observations
WITH steps AS (
    SELECT *, lag(snapshot_ts) OVER w AS previous_ts, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0
    FROM observations
    WHERE flight_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    WINDOW w AS (PARTITION BY flight_id ORDER BY snapshot_ts)
), zones AS (
    FROM zone_tree WHERE NOT (isnan(tl_y) OR isnan(tl_x) OR isnan(br_y) OR isnan(br_x))
)
SELECT flight_id, snapshot_ts, zone_name,
       if(latitude BETWEEN br_y AND tl_y AND longitude BETWEEN tl_x AND br_x, 'enter', 'exit') AS event, previous_ts
FROM steps
JOIN zones ON (latitude BETWEEN br_y AND tl_y AND longitude BETWEEN tl_x AND br_x)
           <> (lat0 BETWEEN br_y AND tl_y AND lon0 BETWEEN tl_x AND br_x)
