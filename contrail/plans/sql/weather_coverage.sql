-- Departures of each station airport, and those with a report in their departure hour.
WITH departures AS (
    SELECT origin_airport AS airport_code,
           EXISTS (SELECT 1 FROM weather_obs o
                   WHERE o.airport_code = f.origin_airport AND o.observation_time::DATE = f.flight_date
                     AND hour(o.observation_time) = floor(TRY_CAST(f.scheduled_dep AS DOUBLE) / 100) % 24) AS reported
    FROM flight_legs f
)
SELECT s.airport_code, count(d.airport_code) AS departures,
       count(*) FILTER (WHERE d.reported) AS matched,
       round((100.0 * (count(*) FILTER (WHERE d.reported)) / nullif(count(d.airport_code), 0))::DECIMAL(38,10), 1)::DOUBLE AS coverage_pct
FROM station_map s LEFT JOIN departures d USING (airport_code)
GROUP BY s.airport_code
