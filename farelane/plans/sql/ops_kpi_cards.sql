SELECT count(*) AS rides, count(DISTINCT ride_id) AS active_rides, count(fare) AS priced_rides,
    sum(cents) / 100 AS total_revenue, avg(surge_multiplier) AS avg_surge
FROM priced_rides
