-- Rule failure counts over airport load candidates.
WITH cand AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY airport_code ORDER BY TRY_CAST(id AS DOUBLE), id) AS rk
        FROM airport_rows WHERE airport_code IS NOT NULL AND airport_code <> '\N' AND length(airport_code) = 3
    ) WHERE rk = 1
), c AS (
    SELECT CASE WHEN airport_name IN ('\N', '') THEN NULL ELSE airport_name END AS airport_name, CASE WHEN country IN ('\N', '') THEN NULL ELSE country END AS country,
           CASE WHEN latitude <> '\N' THEN latitude END AS latitude,
           CASE WHEN longitude <> '\N' THEN longitude END AS longitude
    FROM cand
)
SELECT 'airport_name' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE (airport_name IS NULL OR airport_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>'))) AS failures FROM c
UNION ALL
SELECT 'country' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE (country IS NULL OR country IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>'))) AS failures FROM c
UNION ALL
SELECT 'latitude' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE (latitude IS NULL OR latitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>'))) AS failures FROM c
UNION ALL
SELECT 'latitude' AS "column", 'type' AS rule, count(*) FILTER (WHERE NOT (latitude IS NULL OR latitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND CASE WHEN regexp_full_match(trim(latitude, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(latitude, ' 	
') AS DOUBLE) END IS NULL) AS failures FROM c
UNION ALL
SELECT 'latitude' AS "column", 'ge_-90' AS rule, count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(trim(latitude, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(latitude, ' 	
') AS DOUBLE) END < -90, FALSE)) AS failures FROM c
UNION ALL
SELECT 'latitude' AS "column", 'le_90' AS rule, count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(trim(latitude, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(latitude, ' 	
') AS DOUBLE) END > 90, FALSE)) AS failures FROM c
UNION ALL
SELECT 'longitude' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE (longitude IS NULL OR longitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>'))) AS failures FROM c
UNION ALL
SELECT 'longitude' AS "column", 'type' AS rule, count(*) FILTER (WHERE NOT (longitude IS NULL OR longitude IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND CASE WHEN regexp_full_match(trim(longitude, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(longitude, ' 	
') AS DOUBLE) END IS NULL) AS failures FROM c
UNION ALL
SELECT 'longitude' AS "column", 'ge_-180' AS rule, count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(trim(longitude, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(longitude, ' 	
') AS DOUBLE) END < -180, FALSE)) AS failures FROM c
UNION ALL
SELECT 'longitude' AS "column", 'le_180' AS rule, count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(trim(longitude, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(longitude, ' 	
') AS DOUBLE) END > 180, FALSE)) AS failures FROM c
