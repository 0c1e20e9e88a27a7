-- The carrier dimension after a load: stored rows plus every new code.
WITH cand AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY airport_code ORDER BY TRY_CAST(id AS DOUBLE), id) AS rk
        FROM airport_rows WHERE airport_code IS NOT NULL AND airport_code <> '\N' AND length(airport_code) = 3
    ) WHERE rk = 1
), airports AS (
    SELECT airport_code FROM airport_dim UNION SELECT airport_code FROM cand
), firsts AS (
    SELECT Reporting_Airline AS carrier_code, TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(DOT_ID_Reporting_Airline, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(DOT_ID_Reporting_Airline, ' 	
') AS DOUBLE) END) AS INTEGER) AS dot_id,
           row_number() OVER (PARTITION BY Reporting_Airline ORDER BY file_name, row_number) AS rk
    FROM flight_rows WHERE Reporting_Airline IS NOT NULL AND Reporting_Airline NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')
), carriers AS (
    SELECT carrier_code, carrier_name, dot_id FROM carrier_dim
    UNION ALL
    SELECT f.carrier_code, coalesce(n.carrier_name, 'Carrier ' || f.carrier_code), f.dot_id
    FROM firsts f LEFT JOIN carrier_names n ON n.carrier_code = f.carrier_code
    WHERE f.rk = 1 AND f.carrier_code NOT IN (SELECT carrier_code FROM carrier_dim)
)
SELECT carrier_code, carrier_name, dot_id FROM carriers
