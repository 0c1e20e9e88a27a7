-- The fifteen busiest directed routes with both cities.
SELECT f.origin_airport AS origin, o.city AS origin_city, f.dest_airport AS destination, d.city AS dest_city,
       count(*) AS total_flights,
       round(avg((f.arr_delay)::DECIMAL(18,6))::DECIMAL(38,10), 1)::DOUBLE AS avg_delay
FROM flight_legs f
JOIN airport_dim o ON o.airport_code = f.origin_airport
JOIN airport_dim d ON d.airport_code = f.dest_airport
GROUP BY 1, 2, 3, 4
ORDER BY total_flights DESC, origin, destination
LIMIT 15
