-- Typed leg columns of every raw flight row.
SELECT file_name, row_number,
       CASE WHEN regexp_full_match(trim(FlightDate, ' 	

'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(FlightDate, ' 	

') AS DATE) END AS flight_date,
       CASE WHEN trim(Reporting_Airline, ' 	

') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE trim(Reporting_Airline, ' 	

') END AS carrier_code,
       CASE WHEN trim(Tail_Number, ' 	

') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE trim(Tail_Number, ' 	

') END AS tail_number,
       TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(Flight_Number_Reporting_Airline, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Flight_Number_Reporting_Airline, ' 	

') AS DOUBLE) END) AS INTEGER) AS flight_number,
       CASE WHEN trim(Origin, ' 	

') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE trim(Origin, ' 	

') END AS origin_airport,
       CASE WHEN trim(OriginCityName, ' 	

') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE trim(OriginCityName, ' 	

') END AS origin_city,
       CASE WHEN trim(OriginState, ' 	

') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE trim(OriginState, ' 	

') END AS origin_state,
       CASE WHEN trim(Dest, ' 	

') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE trim(Dest, ' 	

') END AS dest_airport,
       CASE WHEN trim(DestCityName, ' 	

') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE trim(DestCityName, ' 	

') END AS dest_city,
       CASE WHEN trim(DestState, ' 	

') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE trim(DestState, ' 	

') END AS dest_state,
       CASE WHEN TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(CRSDepTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CRSDepTime, ' 	

') AS DOUBLE) END) AS INTEGER) >= 0 THEN CASE WHEN length(TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(CRSDepTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CRSDepTime, ' 	

') AS DOUBLE) END) AS INTEGER)::VARCHAR) >= 4 THEN TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(CRSDepTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CRSDepTime, ' 	

') AS DOUBLE) END) AS INTEGER)::VARCHAR ELSE lpad(TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(CRSDepTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CRSDepTime, ' 	

') AS DOUBLE) END) AS INTEGER)::VARCHAR, 4, '0') END END AS scheduled_dep,
       CASE WHEN TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(DepTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(DepTime, ' 	

') AS DOUBLE) END) AS INTEGER) >= 0 THEN CASE WHEN length(TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(DepTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(DepTime, ' 	

') AS DOUBLE) END) AS INTEGER)::VARCHAR) >= 4 THEN TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(DepTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(DepTime, ' 	

') AS DOUBLE) END) AS INTEGER)::VARCHAR ELSE lpad(TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(DepTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(DepTime, ' 	

') AS DOUBLE) END) AS INTEGER)::VARCHAR, 4, '0') END END AS actual_dep,
       CASE WHEN regexp_full_match(trim(DepDelay, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(DepDelay, ' 	

') AS DOUBLE) END AS dep_delay,
       CASE WHEN regexp_full_match(trim(DepDelayMinutes, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(DepDelayMinutes, ' 	

') AS DOUBLE) END AS dep_delay_minutes,
       coalesce(TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(DepDel15, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(DepDel15, ' 	

') AS DOUBLE) END) AS INTEGER) <> 0, FALSE) AS dep_delay_15,
       CASE WHEN TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(CRSArrTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CRSArrTime, ' 	

') AS DOUBLE) END) AS INTEGER) >= 0 THEN CASE WHEN length(TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(CRSArrTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CRSArrTime, ' 	

') AS DOUBLE) END) AS INTEGER)::VARCHAR) >= 4 THEN TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(CRSArrTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CRSArrTime, ' 	

') AS DOUBLE) END) AS INTEGER)::VARCHAR ELSE lpad(TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(CRSArrTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CRSArrTime, ' 	

') AS DOUBLE) END) AS INTEGER)::VARCHAR, 4, '0') END END AS scheduled_arr,
       CASE WHEN TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(ArrTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ArrTime, ' 	

') AS DOUBLE) END) AS INTEGER) >= 0 THEN CASE WHEN length(TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(ArrTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ArrTime, ' 	

') AS DOUBLE) END) AS INTEGER)::VARCHAR) >= 4 THEN TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(ArrTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ArrTime, ' 	

') AS DOUBLE) END) AS INTEGER)::VARCHAR ELSE lpad(TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(ArrTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ArrTime, ' 	

') AS DOUBLE) END) AS INTEGER)::VARCHAR, 4, '0') END END AS actual_arr,
       CASE WHEN regexp_full_match(trim(ArrDelay, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ArrDelay, ' 	

') AS DOUBLE) END AS arr_delay,
       CASE WHEN regexp_full_match(trim(ArrDelayMinutes, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ArrDelayMinutes, ' 	

') AS DOUBLE) END AS arr_delay_minutes,
       coalesce(TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(ArrDel15, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ArrDel15, ' 	

') AS DOUBLE) END) AS INTEGER) <> 0, FALSE) AS arr_delay_15,
       coalesce(TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(Cancelled, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Cancelled, ' 	

') AS DOUBLE) END) AS INTEGER) <> 0, FALSE) AS cancelled,
       CASE WHEN trim(CancellationCode, ' 	

') IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>') THEN NULL ELSE trim(CancellationCode, ' 	

') END AS cancellation_code,
       coalesce(TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(Diverted, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Diverted, ' 	

') AS DOUBLE) END) AS INTEGER) <> 0, FALSE) AS diverted,
       CASE WHEN regexp_full_match(trim(Distance, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Distance, ' 	

') AS DOUBLE) END AS distance,
       CASE WHEN regexp_full_match(trim(AirTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(AirTime, ' 	

') AS DOUBLE) END AS air_time,
       CASE WHEN regexp_full_match(trim(CRSElapsedTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CRSElapsedTime, ' 	

') AS DOUBLE) END AS scheduled_elapsed,
       CASE WHEN regexp_full_match(trim(ActualElapsedTime, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ActualElapsedTime, ' 	

') AS DOUBLE) END AS actual_elapsed,
       CASE WHEN regexp_full_match(trim(CarrierDelay, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CarrierDelay, ' 	

') AS DOUBLE) END AS carrier_delay,
       CASE WHEN regexp_full_match(trim(WeatherDelay, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(WeatherDelay, ' 	

') AS DOUBLE) END AS weather_delay,
       CASE WHEN regexp_full_match(trim(NASDelay, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(NASDelay, ' 	

') AS DOUBLE) END AS nas_delay,
       CASE WHEN regexp_full_match(trim(SecurityDelay, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(SecurityDelay, ' 	

') AS DOUBLE) END AS security_delay,
       CASE WHEN regexp_full_match(trim(LateAircraftDelay, ' 	

'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(LateAircraftDelay, ' 	

') AS DOUBLE) END AS late_aircraft_delay
FROM flight_rows
