-- Typed observations of every station report with a time.
WITH nw AS (
    SELECT airport_code, TRY_CAST(split_part(trim(valid, ' 	
'), ' ', 1) AS DATE) AS observation_date,
           TRY_STRPTIME(trim(valid, ' 	
'), '%Y-%m-%d %H:%M') AS observation_time,
           CASE WHEN regexp_full_match(trim(tmpf, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(tmpf, ' 	
') AS DOUBLE) END AS avg_temperature,
           round((CASE WHEN regexp_full_match(trim(sknt, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sknt, ' 	
') AS DOUBLE) END * 1.15078)::DECIMAL(38,10), 1)::DOUBLE AS avg_wind_speed,
           CASE WHEN regexp_full_match(trim(vsby, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(vsby, ' 	
') AS DOUBLE) END AS avg_visibility,
           CASE WHEN regexp_full_match(trim(p01i, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(p01i, ' 	
') AS DOUBLE) END AS precipitation
    FROM weather_reports WHERE valid IS NOT NULL AND trim(valid, ' 	
') <> ''
)
SELECT * FROM nw
