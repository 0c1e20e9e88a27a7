-- Summary of the stored flights.
SELECT count(*) AS total_flights, count(DISTINCT carrier_code) AS carriers, count(DISTINCT origin_airport) AS origins,
       count(DISTINCT dest_airport) AS dests, avg(arr_delay::DECIMAL(18,6))::DOUBLE AS avg_delay,
       sum(CASE WHEN cancelled THEN 1 ELSE 0 END)::BIGINT AS cancellations
FROM flight_legs
