-- Each snapshot's airlines, numbered as first seen.
-- uses: observations, airline_names
SELECT snapshot_ts, airline_name, airline_iata,
       row_number() OVER (PARTITION BY snapshot_ts ORDER BY min(ingest_seq)) - 1 AS id
FROM observations LEFT JOIN airline_names USING (airline_iata)
WHERE airline_iata IS NOT NULL
GROUP BY snapshot_ts, airline_name, airline_iata
