-- Each fact line with what its keys lead to.
WITH airports AS (SELECT DISTINCT ON (folder, id) * FROM published_airports ORDER BY line_no),
     datetimes AS (SELECT DISTINCT ON (folder, id) * FROM published_datetimes ORDER BY line_no),
     airlines AS (SELECT DISTINCT ON (folder, id) * FROM published_airlines ORDER BY line_no),
     aircrafts AS (SELECT DISTINCT ON (folder, id) * FROM published_aircrafts ORDER BY line_no)
SELECT f.folder, f.line_no, heading, altitude, ground_speed, onground, latitude, longitude,
       o.airport_iata AS origin_iata, o.airport_name AS origin_name, o.airport_country_code AS origin_country,
       d.airport_iata AS destination_iata, d.airport_name AS destination_name,
       d.airport_country_code AS destination_country,
       aircraft_registration, aircraft_model, aircraft_code, airline_iata, airline_name, utc, year, month, day, hour
FROM (SELECT DISTINCT * FROM published_flights) f
LEFT JOIN airports o ON o.folder = f.folder AND o.id = origin_airport_id
LEFT JOIN airports d ON d.folder = f.folder AND d.id = destination_airport_id
LEFT JOIN aircrafts a ON a.folder = f.folder AND a.id = aircraft_id
LEFT JOIN airlines l ON l.folder = f.folder AND l.id = airline_id
LEFT JOIN datetimes t ON t.folder = f.folder AND t.id = datetimes_id
