-- How far the feed had moved on when each snapshot's records arrived.
WITH lags AS (
    SELECT snapshot_ts, (epoch_us(max(snapshot_ts) OVER (ORDER BY ingest_seq)) - epoch_us(snapshot_ts)) // 1000000
           AS lag
    FROM flight_feed
)
SELECT snapshot_ts, count(*) AS feed_rows, count(*) FILTER (lag > 0) AS late_rows,
       count(*) FILTER (lag > 7200) AS late_over_2h, max(lag) AS max_lag_seconds
FROM lags
GROUP BY snapshot_ts
