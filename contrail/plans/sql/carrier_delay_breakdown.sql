-- Mean minutes of each delay cause over each carrier's late legs.
SELECT f.carrier_code, c.carrier_name,
       round(avg((f.carrier_delay)::DECIMAL(18,6))::DECIMAL(38,10), 1)::DOUBLE AS avg_carrier_delay,
       round(avg((f.weather_delay)::DECIMAL(18,6))::DECIMAL(38,10), 1)::DOUBLE AS avg_weather_delay,
       round(avg((f.nas_delay)::DECIMAL(18,6))::DECIMAL(38,10), 1)::DOUBLE AS avg_nas_delay,
       round(avg((f.security_delay)::DECIMAL(18,6))::DECIMAL(38,10), 1)::DOUBLE AS avg_security_delay,
       round(avg((f.late_aircraft_delay)::DECIMAL(18,6))::DECIMAL(38,10), 1)::DOUBLE AS avg_late_aircraft_delay
FROM flight_legs f JOIN carrier_dim c ON c.carrier_code = f.carrier_code
WHERE f.arr_delay_15
GROUP BY f.carrier_code, c.carrier_name
