SELECT is_rush_hour, demand_level, weather, count(*) AS rides, avg(surge_multiplier) AS avg_surge,
    count(*) FILTER (surge_multiplier >= 2) AS high_surge_rides,
    avg(surge_multiplier) / nullif((SELECT avg(surge_multiplier) FROM listed_rides), 0) AS lift
FROM listed_rides
WHERE surge_multiplier IS NOT NULL
GROUP BY is_rush_hour, demand_level, weather
