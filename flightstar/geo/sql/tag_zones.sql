-- The zones that contain each observation.
-- uses: observations, flatten_zones
SELECT snapshot_ts, ingest_seq, flight_id, count(zone_path)::INT AS zone_count,
       string_agg(zone_name, ',' ORDER BY zone_name) FILTER (depth = 1) AS top_zones,
       first(zone_path ORDER BY depth DESC, zone_path) AS deepest_zone
FROM observations
LEFT JOIN (FROM flatten_zones WHERE NOT isnan(north) AND NOT isnan(east))
    ON latitude BETWEEN south AND north AND longitude BETWEEN west AND east
GROUP BY ALL
