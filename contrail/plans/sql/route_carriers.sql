-- Carriers on each directed route.
SELECT f.origin_airport, f.dest_airport, f.carrier_code, c.carrier_name, count(*) AS flights,
       round(avg((f.arr_delay)::DECIMAL(18,6))::DECIMAL(38,10), 1)::DOUBLE AS avg_delay
FROM flight_legs f JOIN carrier_dim c ON c.carrier_code = f.carrier_code
GROUP BY 1, 2, 3, 4
ORDER BY 1, 2, flights DESC, 3
