-- Delay pattern by scheduled departure hour.
SELECT (floor(TRY_CAST(scheduled_dep AS DOUBLE) / 100) % 24)::INTEGER AS dep_hour,
       count(*) AS total_flights,
       round(avg((arr_delay)::DECIMAL(18,6))::DECIMAL(38,10), 1)::DOUBLE AS avg_delay,
       round((100.0 * (count(*) FILTER (WHERE arr_delay_15)) / nullif(count(*), 0))::DECIMAL(38,10), 1)::DOUBLE AS delayed_pct,
       round((100.0 * (count(*) FILTER (WHERE cancelled)) / nullif(count(*), 0))::DECIMAL(38,10), 2)::DOUBLE AS cancel_rate
FROM flight_legs
WHERE TRY_CAST(scheduled_dep AS DOUBLE) IS NOT NULL
GROUP BY 1
ORDER BY 1
