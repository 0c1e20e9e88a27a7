-- The airport dimension after a load: stored rows plus new three-letter codes.
WITH cand AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY airport_code ORDER BY TRY_CAST(id AS DOUBLE), id) AS rk
        FROM airport_rows WHERE airport_code IS NOT NULL AND airport_code <> '\N' AND length(airport_code) = 3
    ) WHERE rk = 1
)
SELECT airport_code, airport_name, city, state, country, latitude, longitude, altitude, timezone FROM airport_dim
UNION ALL
SELECT airport_code, CASE WHEN airport_name IN ('\N', '') THEN NULL ELSE airport_name END, CASE WHEN city IN ('\N', '') THEN NULL ELSE city END, NULL, CASE WHEN country IN ('\N', '') THEN NULL ELSE country END,
       CASE WHEN regexp_full_match(trim(CASE WHEN latitude IN ('\N', '') THEN NULL ELSE latitude END, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN latitude IN ('\N', '') THEN NULL ELSE latitude END, ' 	
') AS DOUBLE) END, CASE WHEN regexp_full_match(trim(CASE WHEN longitude IN ('\N', '') THEN NULL ELSE longitude END, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN longitude IN ('\N', '') THEN NULL ELSE longitude END, ' 	
') AS DOUBLE) END, TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(CASE WHEN altitude IN ('\N', '') THEN NULL ELSE altitude END, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CASE WHEN altitude IN ('\N', '') THEN NULL ELSE altitude END, ' 	
') AS DOUBLE) END) AS INTEGER), CASE WHEN timezone IN ('\N', '') THEN NULL ELSE timezone END
FROM cand WHERE airport_code NOT IN (SELECT airport_code FROM airport_dim)
