-- Legs 5001 to 6000 in flight_id order.
SELECT flight_id, flight_date, carrier_code, origin_airport, dest_airport
FROM flight_legs ORDER BY flight_id LIMIT 1000 OFFSET 5000
