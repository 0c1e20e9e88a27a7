-- Delay pattern by weekday, Monday 0.
SELECT (isodow(flight_date) - 1)::INTEGER AS day_of_week, dayname(min(flight_date)) AS day_name,
       count(*) AS total_flights,
       round(avg((arr_delay)::DECIMAL(18,6))::DECIMAL(38,10), 1)::DOUBLE AS avg_delay,
       round((100.0 * (count(*) FILTER (WHERE arr_delay_15)) / nullif(count(*), 0))::DECIMAL(38,10), 1)::DOUBLE AS delayed_pct
FROM flight_legs
GROUP BY isodow(flight_date)
ORDER BY 1
