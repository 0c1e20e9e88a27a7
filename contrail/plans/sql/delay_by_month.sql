-- Delay pattern by calendar month, years merged.
SELECT month(flight_date)::INTEGER AS month, monthname(min(flight_date)) AS month_name,
       count(*) AS total_flights,
       round(avg((arr_delay)::DECIMAL(18,6))::DECIMAL(38,10), 1)::DOUBLE AS avg_delay,
       round((100.0 * (count(*) FILTER (WHERE arr_delay_15)) / nullif(count(*), 0))::DECIMAL(38,10), 1)::DOUBLE AS delayed_pct
FROM flight_legs
GROUP BY month(flight_date)
ORDER BY 1
