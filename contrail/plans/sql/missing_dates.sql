-- Real dates in the landed files that no stored leg has.
SELECT DISTINCT CASE WHEN regexp_full_match(trim(FlightDate, ' 	
'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(FlightDate, ' 	
') AS DATE) END AS date_id FROM flight_rows
WHERE CASE WHEN regexp_full_match(trim(FlightDate, ' 	
'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(FlightDate, ' 	
') AS DATE) END IS NOT NULL
  AND CASE WHEN regexp_full_match(trim(FlightDate, ' 	
'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(FlightDate, ' 	
') AS DATE) END NOT IN (SELECT flight_date FROM flight_legs)
