-- Facts whose key is not the id of the aircraft on their own line.
SELECT DISTINCT folder, line_no, aircraft_id AS old_aircraft_id, a.id AS new_aircraft_id,
       (SELECT first(aircraft_registration ORDER BY o.line_no) FROM published_aircrafts o
        WHERE o.folder = f.folder AND o.id = f.aircraft_id) AS old_registration,
       aircraft_registration AS new_registration
FROM published_flights f JOIN published_aircrafts a USING (folder, line_no)
WHERE a.id IS NOT NULL AND a.id IS DISTINCT FROM aircraft_id
