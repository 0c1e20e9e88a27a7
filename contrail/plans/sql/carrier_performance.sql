-- Carriers ranked by volume with delay, cancellation rate and punctuality.
SELECT f.carrier_code, c.carrier_name, count(*) AS total_flights,
       round(avg((f.arr_delay)::DECIMAL(18,6))::DECIMAL(38,10), 1)::DOUBLE AS avg_delay,
       round((100.0 * (count(*) FILTER (WHERE f.cancelled)) / nullif(count(*), 0))::DECIMAL(38,10), 2)::DOUBLE AS cancel_rate,
       round((100.0 * (count(*) FILTER (WHERE f.arr_delay <= 0 AND NOT f.cancelled)) / nullif(count(*), 0))::DECIMAL(38,10), 1)::DOUBLE AS on_time_pct
FROM flight_legs f JOIN carrier_dim c ON c.carrier_code = f.carrier_code
GROUP BY f.carrier_code, c.carrier_name
ORDER BY total_flights DESC NULLS FIRST, f.carrier_code
LIMIT 20
