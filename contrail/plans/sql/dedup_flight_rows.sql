-- Raw rows kept: first per flight key in file order, and every row whose key has a NULL.
WITH k AS (
    SELECT file_name, row_number, CASE WHEN regexp_full_match(trim(FlightDate, ' 	

'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(FlightDate, ' 	

') AS DATE) END AS d, CASE WHEN trim(Reporting_Airline, ' 	

') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE trim(Reporting_Airline, ' 	

') END AS c,
           TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(Flight_Number_Reporting_Airline, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Flight_Number_Reporting_Airline, ' 	

') AS DOUBLE) END) AS INTEGER) AS n, CASE WHEN trim(Origin, ' 	

') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE trim(Origin, ' 	

') END AS o, CASE WHEN TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(CRSDepTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CRSDepTime, ' 	

') AS DOUBLE) END) AS INTEGER) >= 0 THEN CASE WHEN length(TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(CRSDepTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CRSDepTime, ' 	

') AS DOUBLE) END) AS INTEGER)::VARCHAR) >= 4 THEN TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(CRSDepTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CRSDepTime, ' 	

') AS DOUBLE) END) AS INTEGER)::VARCHAR ELSE lpad(TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(CRSDepTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CRSDepTime, ' 	

') AS DOUBLE) END) AS INTEGER)::VARCHAR, 4, '0') END END AS s
    FROM flight_rows
)
SELECT file_name, row_number FROM k WHERE d IS NULL OR c IS NULL OR n IS NULL OR o IS NULL OR s IS NULL
UNION ALL
SELECT file_name, row_number FROM (
    SELECT file_name, row_number, row_number() OVER (PARTITION BY d, c, n, o, s ORDER BY file_name, row_number) AS rk
    FROM k WHERE d IS NOT NULL AND c IS NOT NULL AND n IS NOT NULL AND o IS NOT NULL AND s IS NOT NULL
) WHERE rk = 1
