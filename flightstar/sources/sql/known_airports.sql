-- The first complete line of each airport code.
SELECT DISTINCT ON (iata) iata, icao, airport, latitude, longitude, region_name, country_code
FROM airport_lookup
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
ORDER BY lookup_seq
