-- Lookups of the carrier with the most legs and of an unknown code.
WITH biggest AS (
    SELECT carrier_code FROM flight_legs GROUP BY carrier_code ORDER BY count(*) DESC, carrier_code LIMIT 1
), probes AS (
    SELECT 1 AS n, carrier_code AS code FROM biggest UNION ALL SELECT 2, 'ZZ'
)
SELECT c.carrier_code, c.carrier_name,
       CASE WHEN c.carrier_code IS NULL THEN 'Carrier ''' || p.code || ''' not found' END AS error
FROM probes p LEFT JOIN carrier_dim c ON c.carrier_code = upper(p.code)
