-- Legs referencing codes missing from the dimensions.
SELECT flight_id, 'origin_airport' AS "column", origin_airport AS value FROM flight_legs
WHERE origin_airport NOT IN (SELECT airport_code FROM airport_dim)
UNION ALL
SELECT flight_id, 'dest_airport', dest_airport FROM flight_legs
WHERE dest_airport NOT IN (SELECT airport_code FROM airport_dim)
UNION ALL
SELECT flight_id, 'carrier_code', carrier_code FROM flight_legs
WHERE carrier_code NOT IN (SELECT carrier_code FROM carrier_dim)
