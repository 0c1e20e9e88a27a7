-- Legs by their origin's departure-hour condition.
WITH hourly_raw AS (
    SELECT airport_code, date_trunc('hour', observation_time) AS observation_hour,
           round(avg((avg_temperature)::DECIMAL(18,6))::DECIMAL(38,10), 1)::DOUBLE AS temperature,
           round(avg((avg_wind_speed)::DECIMAL(18,6))::DECIMAL(38,10), 1)::DOUBLE AS wind_speed,
           round(avg((avg_visibility)::DECIMAL(18,6))::DECIMAL(38,10), 1)::DOUBLE AS visibility,
           max(precipitation) AS precipitation
    FROM weather_obs
    GROUP BY 1, 2
), hourly AS (
    SELECT airport_code, observation_hour::DATE AS observation_date, observation_hour,
           hour(observation_hour)::INTEGER AS hour, temperature, wind_speed, visibility, precipitation,
           CASE WHEN coalesce(precipitation, 0) > 0 AND temperature < 32 THEN 'Snow'
                WHEN coalesce(precipitation, 0) > 0.1 THEN 'Rain'
                WHEN coalesce(precipitation, 0) > 0 THEN 'Light Rain'
                WHEN coalesce(nullif(visibility, 0), 10) < 3 THEN 'Fog/Low Visibility'
                WHEN temperature < 32 THEN 'Cold/Clear'
                ELSE 'Clear' END AS conditions
    FROM hourly_raw
), matched AS (
    SELECT f.*, h.temperature, h.wind_speed, h.visibility, h.precipitation, h.conditions
    FROM flight_legs f
    JOIN hourly h ON h.airport_code = f.origin_airport AND h.observation_date = f.flight_date
                 AND h.hour = (floor(TRY_CAST(f.scheduled_dep AS DOUBLE) / 100) % 24)::INTEGER
)
SELECT conditions, count(*) AS total_flights, count(*) FILTER (WHERE cancelled) AS cancelled,
       round((100.0 * (count(*) FILTER (WHERE cancelled)) / nullif(count(*), 0))::DECIMAL(38,10), 1)::DOUBLE AS cancel_pct,
       round(avg((arr_delay)::DECIMAL(18,6))::DECIMAL(38,10), 1)::DOUBLE AS avg_delay
FROM matched WHERE conditions IS NOT NULL
GROUP BY conditions
ORDER BY avg_delay DESC NULLS LAST, conditions
