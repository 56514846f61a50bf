-- Patches of touching cells with aircraft on the ground.
-- uses: observations
WITH RECURSIVE parked AS (
    SELECT *, floor(latitude * 64) AS y, floor(longitude * 64) AS x
    FROM observations
    WHERE onground = 1 AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
), cells AS (
    SELECT y, x, min(ingest_seq) AS seq FROM parked GROUP BY y, x
), reached AS (
    FROM cells
    UNION
    SELECT c.y, c.x, r.seq
    FROM reached r JOIN cells c ON c.y BETWEEN r.y - 1 AND r.y + 1 AND c.x BETWEEN r.x - 1 AND r.x + 1
)
SELECT first_seq, count(*) AS observations, count(DISTINCT aircraft_registration) AS aircraft,
       count(DISTINCT (y, x)) AS cells, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM parked JOIN (SELECT y, x, min(seq) AS first_seq FROM reached GROUP BY y, x) USING (y, x)
GROUP BY first_seq
HAVING count(*) >= 3
