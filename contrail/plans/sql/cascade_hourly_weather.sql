-- Hourly weather at each hit airport on its disruption date.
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
), per AS (
    SELECT flight_date, origin_airport AS airport_code, count(*) AS total_flights,
           count(*) FILTER (WHERE cancelled) AS cancelled,
           count(*) FILTER (WHERE cancelled AND cancellation_code = 'B') AS weather_cancelled,
           round((100.0 * (count(*) FILTER (WHERE cancelled)) / nullif(count(*), 0))::DECIMAL(38,10), 1)::DOUBLE AS cancel_pct,
           round(avg((arr_delay)::DECIMAL(18,6))::DECIMAL(38,10), 1)::DOUBLE AS avg_delay
    FROM flight_legs GROUP BY 1, 2
), hit AS (
    SELECT flight_date, airport_code
    FROM (SELECT *, row_number() OVER (PARTITION BY flight_date ORDER BY weather_cancelled DESC, airport_code) AS rk
          FROM per WHERE weather_cancelled >= 5)
    WHERE rk <= 15
)
SELECT h.observation_date AS flight_date, h.airport_code, strftime(h.observation_hour, '%Y-%m-%d %H:%M:%S') AS hour,
       h.temperature, h.wind_speed, h.visibility, h.precipitation, h.conditions
FROM hourly h JOIN hit ON hit.airport_code = h.airport_code AND hit.flight_date = h.observation_date
ORDER BY 1, 2, 3
