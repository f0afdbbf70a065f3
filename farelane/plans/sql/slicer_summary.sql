SELECT ride_date, service_tier, source, count(*) AS rides, count(DISTINCT ride_id) AS active_rides,
    sum(cents) / 100 AS revenue, avg(surge_multiplier) AS avg_surge
FROM priced_rides
GROUP BY CUBE (ride_date, service_tier, source)
HAVING count(*) > 0
