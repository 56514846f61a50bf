-- The data rows and empty fields of each published table.
-- uses: label_owners, flights_fact
WITH headers (table_name, header) AS (
    VALUES ('flights_fact', 'heading,altitude,ground_speed,onground,latitude,longitude,'
               || 'origin_airport_id,destination_airport_id,aircraft_id,datetimes_id'),
           ('airports_dim', 'airport_name,airport_iata,airport_icao,airport_latitude,'
               || 'airport_longitude,airport_region_name,airport_country_code,id'),
           ('datetimes_dim', 'utc,year,month,day,hour,minute,second,id'),
           ('airlines_dim', 'airline_name,airline_iata,id'),
           ('aircrafts_dim', 'id,aircraft_registration,aircraft_model,aircraft_code,airline_id')
), lines AS (
    SELECT snapshot_ts, 'flights_fact' AS table_name, to_json(flights_fact) AS line FROM flights_fact
    UNION ALL SELECT snapshot_ts, 'airports_dim', to_json(airports_dim) FROM airports_dim
    UNION ALL SELECT snapshot_ts, 'datetimes_dim', to_json(datetimes_dim) FROM datetimes_dim
    UNION ALL SELECT snapshot_ts, 'airlines_dim', to_json(airlines_dim) FROM airlines_dim
    UNION ALL SELECT snapshot_ts, 'aircrafts_dim', to_json(aircrafts_dim) FROM aircrafts_dim
), counts AS (
    SELECT snapshot_ts, table_name, count(*) AS row_count,
           sum(len([name FOR name IN string_split(header, ',') IF coalesce(line ->> name, '') = ''])) AS empty_fields
    FROM lines JOIN headers USING (table_name)
    GROUP BY ALL
)
SELECT snapshot, table_name, 'transformed_data/' || snapshot || '/' || table_name || '.csv' AS object_key, header,
       coalesce(row_count, 0) AS row_count, coalesce(empty_fields, 0)::BIGINT AS empty_fields
FROM (SELECT *, unnest((SELECT list(table_name) FROM headers)) AS table_name FROM label_owners)
JOIN headers USING (table_name)
LEFT JOIN counts USING (snapshot_ts, table_name)
