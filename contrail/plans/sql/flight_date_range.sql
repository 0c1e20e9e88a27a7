-- First and last flight date.
SELECT strftime(min(flight_date), '%Y-%m-%d') AS min_date, strftime(max(flight_date), '%Y-%m-%d') AS max_date
FROM flight_legs
