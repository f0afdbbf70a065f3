SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS rides,
    avg(surge_multiplier) AS avg_surge,
    min(surge_multiplier) AS min_surge, max(surge_multiplier) AS max_surge,
    count(*) FILTER (surge_multiplier >= 2) AS high_surge_rides, is_rush_hour
FROM listed_rides
GROUP BY hour_start, is_rush_hour
