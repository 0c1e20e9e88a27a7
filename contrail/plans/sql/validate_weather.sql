-- Rule failure counts over parsed station reports.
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
SELECT 'airport_code' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE airport_code IS NULL) AS failures FROM nw
UNION ALL
SELECT 'airport_code' AS "column", 'length_3_5' AS rule, count(*) FILTER (WHERE airport_code IS NOT NULL AND (length(airport_code) < 3 OR length(airport_code) > 5)) AS failures FROM nw
UNION ALL
SELECT 'observation_date' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE observation_date IS NULL) AS failures FROM nw
UNION ALL
SELECT 'observation_time' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE observation_time IS NULL) AS failures FROM nw
UNION ALL
SELECT 'avg_temperature' AS "column", 'ge_-60' AS rule, count(*) FILTER (WHERE coalesce(avg_temperature < -60, FALSE)) AS failures FROM nw
UNION ALL
SELECT 'avg_temperature' AS "column", 'le_130' AS rule, count(*) FILTER (WHERE coalesce(avg_temperature > 130, FALSE)) AS failures FROM nw
UNION ALL
SELECT 'avg_wind_speed' AS "column", 'ge_0' AS rule, count(*) FILTER (WHERE coalesce(avg_wind_speed < 0, FALSE)) AS failures FROM nw
UNION ALL
SELECT 'avg_wind_speed' AS "column", 'le_200' AS rule, count(*) FILTER (WHERE coalesce(avg_wind_speed > 200, FALSE)) AS failures FROM nw
UNION ALL
SELECT 'avg_visibility' AS "column", 'ge_0' AS rule, count(*) FILTER (WHERE coalesce(avg_visibility < 0, FALSE)) AS failures FROM nw
UNION ALL
SELECT 'avg_visibility' AS "column", 'le_50' AS rule, count(*) FILTER (WHERE coalesce(avg_visibility > 50, FALSE)) AS failures FROM nw
UNION ALL
SELECT 'precipitation' AS "column", 'ge_0' AS rule, count(*) FILTER (WHERE coalesce(precipitation < 0, FALSE)) AS failures FROM nw
