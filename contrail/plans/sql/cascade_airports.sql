-- Per date, origins with five or more weather cancellations, worst fifteen.
WITH per AS (
    SELECT flight_date, origin_airport AS airport_code, count(*) AS total_flights,
           count(*) FILTER (WHERE cancelled) AS cancelled,
           count(*) FILTER (WHERE cancelled AND cancellation_code = 'B') AS weather_cancelled,
           round((100.0 * (count(*) FILTER (WHERE cancelled)) / nullif(count(*), 0))::DECIMAL(38,10), 1)::DOUBLE AS cancel_pct,
           round(avg((arr_delay)::DECIMAL(18,6))::DECIMAL(38,10), 1)::DOUBLE AS avg_delay
    FROM flight_legs GROUP BY 1, 2
)
SELECT flight_date, airport_code, total_flights, cancelled, weather_cancelled, cancel_pct, avg_delay
FROM (SELECT *, row_number() OVER (PARTITION BY flight_date ORDER BY weather_cancelled DESC, airport_code) AS rk
      FROM per WHERE weather_cancelled >= 5)
WHERE rk <= 15
ORDER BY flight_date, weather_cancelled DESC, airport_code
