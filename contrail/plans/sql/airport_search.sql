-- Every airport with its departures, busiest fifteen.
SELECT a.airport_code, a.airport_name, a.city, a.state, coalesce(d.n, 0)::BIGINT AS flight_count
FROM airport_dim a
LEFT JOIN (SELECT origin_airport, count(*) AS n FROM flight_legs GROUP BY 1) d ON d.origin_airport = a.airport_code
ORDER BY flight_count DESC, a.airport_code
LIMIT 15
