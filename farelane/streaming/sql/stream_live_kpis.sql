SELECT time_bucket(INTERVAL 15 MINUTES, event_time) AS window_start, count(*) AS rides,
    sum(cents) / 100 AS revenue, avg(surge_multiplier) AS avg_surge
FROM priced_rides
GROUP BY window_start
