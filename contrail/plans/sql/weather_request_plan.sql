-- One weather request per loaded airport with a station, spanning the flight dates.
SELECT s.airport_code, s.station_id, r.start_date, (r.end_date + INTERVAL 1 DAY)::DATE AS end_date
FROM station_map s
JOIN (SELECT DISTINCT airport_code FROM airport_dim) a ON a.airport_code = s.airport_code
JOIN (SELECT min(flight_date) AS start_date, max(flight_date) AS end_date FROM flight_legs) r ON r.start_date IS NOT NULL
