-- Summary of the stored observations.
SELECT count(*) AS total_obs, count(DISTINCT airport_code) AS airports,
       avg(avg_temperature::DECIMAL(18,6))::DOUBLE AS avg_temp,
       sum(CASE WHEN precipitation > 0 THEN 1 ELSE 0 END)::BIGINT AS precip_days,
       sum(CASE WHEN snow_depth > 0 THEN 1 ELSE 0 END)::BIGINT AS snow_days
FROM weather_obs
