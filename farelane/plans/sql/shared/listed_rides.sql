-- The rides that a dashboard shows: those with a time and a listed pickup place.
SELECT classified_rides.*, lat, lon, demand_level, event_time::DATE AS ride_date
FROM classified_rides
JOIN locations ON source = location_name
WHERE event_time IS NOT NULL
