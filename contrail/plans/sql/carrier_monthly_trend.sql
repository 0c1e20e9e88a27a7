-- Volume, delay and cancellation rate per carrier and calendar month.
SELECT f.carrier_code, month(f.flight_date)::INTEGER AS month, monthname(min(f.flight_date)) AS month_name,
       count(*) AS total_flights,
       round(avg((f.arr_delay)::DECIMAL(18,6))::DECIMAL(38,10), 1)::DOUBLE AS avg_delay,
       round((100.0 * (count(*) FILTER (WHERE f.cancelled)) / nullif(count(*), 0))::DECIMAL(38,10), 2)::DOUBLE AS cancel_rate
FROM flight_legs f JOIN carrier_dim c ON c.carrier_code = f.carrier_code
GROUP BY f.carrier_code, month(f.flight_date)
ORDER BY 1, 2
