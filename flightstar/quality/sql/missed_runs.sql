-- The stretches of half hours without a record.
WITH slots AS (SELECT time_bucket(INTERVAL 30 MINUTES, snapshot_ts) AS slot, count(*) AS size
    FROM flight_feed GROUP BY 1)
SELECT lag(slot) OVER w + INTERVAL 30 MINUTES AS gap_start, slot AS gap_end,
       date_diff('minute', lag(slot) OVER w, slot) // 30 - 1 AS missed, lag(size) OVER w AS rows_before,
       size AS rows_after
FROM slots
WINDOW w AS (ORDER BY slot)
QUALIFY missed > 0
