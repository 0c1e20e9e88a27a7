-- The five carriers with the most departures at each origin.
WITH per AS (
    SELECT f.origin_airport AS airport_code, f.carrier_code, c.carrier_name, count(*) AS flights
    FROM flight_legs f JOIN carrier_dim c ON c.carrier_code = f.carrier_code
    GROUP BY 1, 2, 3
)
SELECT airport_code, carrier_code, carrier_name, flights
FROM (SELECT *, row_number() OVER (PARTITION BY airport_code ORDER BY flights DESC, carrier_code) AS rk FROM per)
WHERE rk <= 5
ORDER BY airport_code, flights DESC, carrier_code
