-- Row counts of the six warehouse tables.
SELECT 'flights' AS table_name, count(*) AS row_count FROM flight_legs
UNION ALL SELECT 'date_dim', count(DISTINCT flight_date) FROM flight_legs
UNION ALL SELECT 'carriers', count(*) FROM carrier_dim
UNION ALL SELECT 'airports', count(*) FROM airport_dim
UNION ALL SELECT 'weather_observations', count(*) FROM weather_obs
UNION ALL SELECT 'weather_hourly', count(*) FROM (SELECT DISTINCT airport_code, date_trunc('hour', observation_time) FROM weather_obs)
