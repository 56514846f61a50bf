-- Each snapshot's reported seconds, numbered as first seen.
-- uses: observations
WITH seconds AS (
    SELECT snapshot_ts, time AS utc, min(ingest_seq) AS first_seq,
           CASE WHEN time BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(time * 1000000) END AS moment
    FROM observations
    WHERE time IS NOT NULL
    GROUP BY snapshot_ts, time
)
SELECT snapshot_ts, utc,
       year(moment)::INT AS year, month(moment)::INT AS month, day(moment)::INT AS day,
       hour(moment)::INT AS hour, minute(moment)::INT AS minute, second(moment)::INT AS second,
       row_number() OVER (PARTITION BY snapshot_ts ORDER BY first_seq) - 1 AS id
FROM seconds
