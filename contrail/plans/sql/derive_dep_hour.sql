-- Scheduled departure hour of each leg.
SELECT flight_id, (floor(TRY_CAST(scheduled_dep AS DOUBLE) / 100) % 24)::INTEGER AS dep_hour
FROM flight_legs
