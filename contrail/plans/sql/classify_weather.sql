-- Condition label of each stored observation.
SELECT observation_id,
       CASE WHEN coalesce(precipitation, 0) > 0 AND avg_temperature < 32 THEN 'Snow'
            WHEN coalesce(precipitation, 0) > 0.1 THEN 'Rain'
            WHEN coalesce(precipitation, 0) > 0 THEN 'Light Rain'
            WHEN coalesce(nullif(avg_visibility, 0), 10) < 3 THEN 'Fog/Low Visibility'
            WHEN avg_temperature < 32 THEN 'Cold/Clear'
            ELSE 'Clear' END AS conditions
FROM weather_obs
