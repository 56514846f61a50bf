-- The name on the first line of each airline code.
SELECT DISTINCT ON (iata_code) iata_code AS airline_iata, nullif(name, '') AS airline_name
FROM airline_lookup
ORDER BY lookup_seq
