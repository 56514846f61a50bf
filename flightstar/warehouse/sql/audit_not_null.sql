-- Airlines without a code, and their aircraft.
SELECT DISTINCT folder, line_no, id, airline_name,
       (SELECT count(DISTINCT line_no) FROM published_aircrafts a WHERE a.folder = l.folder AND a.airline_id = l.id)
           AS aircraft
FROM published_airlines l
WHERE airline_iata IS NULL
