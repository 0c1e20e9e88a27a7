-- Departures, arrivals, delays and cancellation rate per airport.
WITH touched AS (
    SELECT origin_airport AS airport_code, TRUE AS is_dep, origin_airport = dest_airport AS is_arr,
           dep_delay, arr_delay, cancelled
    FROM flight_legs
    UNION ALL
    SELECT dest_airport, FALSE, TRUE, dep_delay, arr_delay, cancelled
    FROM flight_legs WHERE dest_airport <> origin_airport
)
SELECT airport_code,
       sum(CASE WHEN is_dep THEN 1 ELSE 0 END)::BIGINT AS departures,
       sum(CASE WHEN is_arr THEN 1 ELSE 0 END)::BIGINT AS arrivals,
       round(avg((CASE WHEN is_dep THEN dep_delay END)::DECIMAL(18,6))::DECIMAL(38,10), 1)::DOUBLE AS avg_dep_delay,
       round(avg((CASE WHEN is_arr THEN arr_delay END)::DECIMAL(18,6))::DECIMAL(38,10), 1)::DOUBLE AS avg_arr_delay,
       round((100.0 * (count(*) FILTER (WHERE cancelled)) / nullif(count(*), 0))::DECIMAL(38,10), 2)::DOUBLE AS cancel_rate
FROM touched
GROUP BY airport_code
