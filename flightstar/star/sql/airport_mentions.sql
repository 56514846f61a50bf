-- Every use of a known airport, as origin (role 0) or destination (role 1).
-- uses: observations, known_airports
SELECT snapshot_ts, ingest_seq, origin_airport, 0 AS role, iata
FROM observations JOIN known_airports ON iata = origin_airport
UNION ALL
SELECT snapshot_ts, ingest_seq, origin_airport, 1, iata
FROM observations JOIN known_airports ON iata = destination_airport
