SELECT slot // 24 + 1 AS day_of_week, slot % 24 AS hour_of_day,
    day_of_week BETWEEN 2 AND 6 AND hour_of_day IN (7, 8, 9, 17, 18, 19) AS is_rush_hour,
    count(event_time) AS rides, avg(price) AS avg_price, avg(surge_multiplier) AS avg_surge
FROM range(168) AS week (slot)
LEFT JOIN ride_history ON slot = dayofweek(event_time) * 24 + hour(event_time)
GROUP BY slot
