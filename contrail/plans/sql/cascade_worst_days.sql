-- The fifteen dates with the most weather cancellations.
SELECT strftime(flight_date, '%Y-%m-%d') AS flight_date,
       count(*) FILTER (WHERE cancelled AND cancellation_code = 'B') AS weather_cancellations,
       count(*) AS total_flights,
       round(avg((arr_delay)::DECIMAL(18,6))::DECIMAL(38,10), 1)::DOUBLE AS avg_delay
FROM flight_legs
GROUP BY flight_legs.flight_date
HAVING weather_cancellations > 0
ORDER BY weather_cancellations DESC, flight_legs.flight_date
LIMIT 15
