-- Cancelled legs of each carrier by official cause.
SELECT carrier_code, cancellation_code,
       CASE cancellation_code WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather'
                              WHEN 'C' THEN 'National Aviation System' WHEN 'D' THEN 'Security' END AS cause,
       count(*) AS cancellations,
       round((100.0 * count(*) / sum(count(*)) OVER (PARTITION BY carrier_code))::DECIMAL(38,10), 1)::DOUBLE AS share_pct
FROM flight_legs WHERE cancelled
GROUP BY carrier_code, cancellation_code
