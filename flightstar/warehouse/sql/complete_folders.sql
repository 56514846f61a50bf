-- The folders that all five tables have.
SELECT folder FROM published_flights
INTERSECT SELECT folder FROM published_airports
INTERSECT SELECT folder FROM published_datetimes
INTERSECT SELECT folder FROM published_airlines
INTERSECT SELECT folder FROM published_aircrafts
