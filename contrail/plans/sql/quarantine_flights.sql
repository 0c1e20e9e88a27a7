-- Raw flight rows with an unknown airport, carrier or date, with every reason.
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
), k AS (
    SELECT file_name, row_number, coalesce(CASE WHEN trim(FlightDate, ' 	
') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE trim(FlightDate, ' 	
') END, 'nan') AS d, coalesce(CASE WHEN trim(Reporting_Airline, ' 	
') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE trim(Reporting_Airline, ' 	
') END, 'nan') AS c,
           coalesce(CASE WHEN trim(Origin, ' 	
') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE trim(Origin, ' 	
') END, 'nan') AS o, coalesce(CASE WHEN trim(Dest, ' 	
') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE trim(Dest, ' 	
') END, 'nan') AS t, CASE WHEN regexp_full_match(trim(FlightDate, ' 	
'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(FlightDate, ' 	
') AS DATE) END AS fd
    FROM flight_rows
), r AS (
    SELECT *, concat_ws('; ',
        CASE WHEN o NOT IN (SELECT airport_code FROM airports) THEN 'Unknown origin airport: ' || o END,
        CASE WHEN t NOT IN (SELECT airport_code FROM airports) THEN 'Unknown dest airport: ' || t END,
        CASE WHEN c NOT IN (SELECT carrier_code FROM carriers) THEN 'Unknown carrier: ' || c END,
        CASE WHEN fd IS NULL THEN 'Unknown date: ' || d END) AS reason
    FROM k
)
SELECT 'flights' AS source, file_name, row_number, concat_ws(',', d, c, o, t) AS raw_data, reason AS rejection_reason
FROM r WHERE reason <> ''
