-- Rule failure counts over raw flight rows.
SELECT 'FlightDate' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE (FlightDate IS NULL OR FlightDate IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>'))) AS failures FROM flight_rows
UNION ALL
SELECT 'Reporting_Airline' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE (Reporting_Airline IS NULL OR Reporting_Airline IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>'))) AS failures FROM flight_rows
UNION ALL
SELECT 'Reporting_Airline' AS "column", 'length_2_10' AS rule, count(*) FILTER (WHERE NOT (Reporting_Airline IS NULL OR Reporting_Airline IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND (length(Reporting_Airline) < 2 OR length(Reporting_Airline) > 10)) AS failures FROM flight_rows
UNION ALL
SELECT 'Origin' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE (Origin IS NULL OR Origin IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>'))) AS failures FROM flight_rows
UNION ALL
SELECT 'Origin' AS "column", 'length_3_5' AS rule, count(*) FILTER (WHERE NOT (Origin IS NULL OR Origin IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND (length(Origin) < 3 OR length(Origin) > 5)) AS failures FROM flight_rows
UNION ALL
SELECT 'Dest' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE (Dest IS NULL OR Dest IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>'))) AS failures FROM flight_rows
UNION ALL
SELECT 'Dest' AS "column", 'length_3_5' AS rule, count(*) FILTER (WHERE NOT (Dest IS NULL OR Dest IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND (length(Dest) < 3 OR length(Dest) > 5)) AS failures FROM flight_rows
UNION ALL
SELECT 'Flight_Number_Reporting_Airline' AS "column", 'type' AS rule, count(*) FILTER (WHERE NOT (Flight_Number_Reporting_Airline IS NULL OR Flight_Number_Reporting_Airline IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND CASE WHEN regexp_full_match(trim(Flight_Number_Reporting_Airline, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Flight_Number_Reporting_Airline, ' 	
') AS DOUBLE) END IS NULL) AS failures FROM flight_rows
UNION ALL
SELECT 'Flight_Number_Reporting_Airline' AS "column", 'gt_0' AS rule, count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(trim(Flight_Number_Reporting_Airline, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Flight_Number_Reporting_Airline, ' 	
') AS DOUBLE) END <= 0, FALSE)) AS failures FROM flight_rows
UNION ALL
SELECT 'DepDelay' AS "column", 'type' AS rule, count(*) FILTER (WHERE NOT (DepDelay IS NULL OR DepDelay IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND CASE WHEN regexp_full_match(trim(DepDelay, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(DepDelay, ' 	
') AS DOUBLE) END IS NULL) AS failures FROM flight_rows
UNION ALL
SELECT 'DepDelay' AS "column", 'ge_-150' AS rule, count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(trim(DepDelay, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(DepDelay, ' 	
') AS DOUBLE) END < -150, FALSE)) AS failures FROM flight_rows
UNION ALL
SELECT 'DepDelay' AS "column", 'le_5000' AS rule, count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(trim(DepDelay, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(DepDelay, ' 	
') AS DOUBLE) END > 5000, FALSE)) AS failures FROM flight_rows
UNION ALL
SELECT 'ArrDelay' AS "column", 'type' AS rule, count(*) FILTER (WHERE NOT (ArrDelay IS NULL OR ArrDelay IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND CASE WHEN regexp_full_match(trim(ArrDelay, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ArrDelay, ' 	
') AS DOUBLE) END IS NULL) AS failures FROM flight_rows
UNION ALL
SELECT 'ArrDelay' AS "column", 'ge_-150' AS rule, count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(trim(ArrDelay, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ArrDelay, ' 	
') AS DOUBLE) END < -150, FALSE)) AS failures FROM flight_rows
UNION ALL
SELECT 'ArrDelay' AS "column", 'le_5000' AS rule, count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(trim(ArrDelay, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ArrDelay, ' 	
') AS DOUBLE) END > 5000, FALSE)) AS failures FROM flight_rows
UNION ALL
SELECT 'Cancelled' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE (Cancelled IS NULL OR Cancelled IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>'))) AS failures FROM flight_rows
UNION ALL
SELECT 'Cancelled' AS "column", 'type' AS rule, count(*) FILTER (WHERE NOT (Cancelled IS NULL OR Cancelled IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND CASE WHEN regexp_full_match(trim(Cancelled, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Cancelled, ' 	
') AS DOUBLE) END IS NULL) AS failures FROM flight_rows
UNION ALL
SELECT 'Cancelled' AS "column", 'in_0_1' AS rule, count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(Cancelled, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Cancelled, ' 	
') AS DOUBLE) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(Cancelled, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Cancelled, ' 	
') AS DOUBLE) END NOT IN (0, 1)) AS failures FROM flight_rows
UNION ALL
SELECT 'Diverted' AS "column", 'not_null' AS rule, count(*) FILTER (WHERE (Diverted IS NULL OR Diverted IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>'))) AS failures FROM flight_rows
UNION ALL
SELECT 'Diverted' AS "column", 'type' AS rule, count(*) FILTER (WHERE NOT (Diverted IS NULL OR Diverted IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND CASE WHEN regexp_full_match(trim(Diverted, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Diverted, ' 	
') AS DOUBLE) END IS NULL) AS failures FROM flight_rows
UNION ALL
SELECT 'Diverted' AS "column", 'in_0_1' AS rule, count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(Diverted, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Diverted, ' 	
') AS DOUBLE) END IS NOT NULL AND CASE WHEN regexp_full_match(trim(Diverted, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Diverted, ' 	
') AS DOUBLE) END NOT IN (0, 1)) AS failures FROM flight_rows
UNION ALL
SELECT 'Distance' AS "column", 'type' AS rule, count(*) FILTER (WHERE NOT (Distance IS NULL OR Distance IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND CASE WHEN regexp_full_match(trim(Distance, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Distance, ' 	
') AS DOUBLE) END IS NULL) AS failures FROM flight_rows
UNION ALL
SELECT 'Distance' AS "column", 'gt_0' AS rule, count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(trim(Distance, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Distance, ' 	
') AS DOUBLE) END <= 0, FALSE)) AS failures FROM flight_rows
UNION ALL
SELECT 'AirTime' AS "column", 'type' AS rule, count(*) FILTER (WHERE NOT (AirTime IS NULL OR AirTime IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')) AND CASE WHEN regexp_full_match(trim(AirTime, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(AirTime, ' 	
') AS DOUBLE) END IS NULL) AS failures FROM flight_rows
UNION ALL
SELECT 'AirTime' AS "column", 'gt_0' AS rule, count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(trim(AirTime, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(AirTime, ' 	
') AS DOUBLE) END <= 0, FALSE)) AS failures FROM flight_rows
UNION ALL
SELECT 'AirTime' AS "column", 'lt_1500' AS rule, count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(trim(AirTime, ' 	
'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(AirTime, ' 	
') AS DOUBLE) END >= 1500, FALSE)) AS failures FROM flight_rows
