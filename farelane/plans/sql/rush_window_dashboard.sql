SELECT date_trunc('day', event_time) + to_hours(if(hour(event_time) < 12, 7, 17)) AS window_start,
    date_trunc('day', event_time) + to_hours(if(hour(event_time) < 12, 10, 20)) AS window_end,
    service_tier, count(*) AS rides, count(DISTINCT ride_id) AS active_rides,
    sum(fare) AS revenue, avg(surge_multiplier) AS avg_surge
FROM priced_rides
WHERE isodow(event_time) <= 5 AND hour(event_time) IN (7, 8, 9, 17, 18, 19)
GROUP BY ALL
