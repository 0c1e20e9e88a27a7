-- Volume, delay and cancellation rate per directed route.
SELECT origin_airport, dest_airport, count(*) AS total_flights,
       round(avg((arr_delay)::DECIMAL(18,6))::DECIMAL(38,10), 1)::DOUBLE AS avg_delay,
       round((100.0 * (count(*) FILTER (WHERE cancelled)) / nullif(count(*), 0))::DECIMAL(38,10), 2)::DOUBLE AS cancel_rate
FROM flight_legs
GROUP BY 1, 2
