-- Minutes of every cause a late leg was delayed by, one row per leg and cause, then summed up by cause.
WITH causes AS (
    UNPIVOT (
        SELECT carrier_delay AS "Carrier", weather_delay AS "Weather", nas_delay AS "NAS",
               security_delay AS "Security", late_aircraft_delay AS "Late Aircraft"
        FROM flight_legs WHERE arr_delay_15
    ) ON COLUMNS(*) INTO NAME delay_type VALUE minutes
), late AS (
    SELECT count(*) AS legs FROM flight_legs WHERE arr_delay_15
), names AS (
    SELECT unnest(['Carrier', 'Weather', 'NAS', 'Security', 'Late Aircraft']) AS delay_type
)
SELECT delay_type,
       CASE WHEN legs > 0 THEN count(minutes) FILTER (minutes > 0) END AS flights_affected,
       round((avg(minutes::DECIMAL(18,6)) FILTER (minutes > 0))::DECIMAL(38,10), 1)::DOUBLE AS avg_minutes
FROM names CROSS JOIN late LEFT JOIN causes USING (delay_type)
GROUP BY delay_type, legs
ORDER BY flights_affected DESC NULLS FIRST, delay_type
