-- The feed that the star is built from.
SELECT * FROM flight_feed
