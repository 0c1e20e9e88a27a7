-- Lookups of the busiest origin, of its lower-case code and of an unknown code.
WITH hub AS (
    SELECT origin_airport AS code FROM flight_legs GROUP BY origin_airport ORDER BY count(*) DESC, origin_airport LIMIT 1
), probes AS (
    SELECT upper(code) AS code FROM hub
    UNION ALL SELECT upper(lower(code)) FROM hub
    UNION ALL SELECT 'ZZZ'
)
SELECT a.airport_code, a.airport_name, a.city, a.state, a.country, a.latitude, a.longitude, a.altitude, a.timezone,
       CASE WHEN a.airport_code IS NULL THEN 'Airport ''' || p.code || ''' not found' END AS error
FROM probes p LEFT JOIN airport_dim a ON a.airport_code = p.code
