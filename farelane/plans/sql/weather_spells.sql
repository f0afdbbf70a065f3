SELECT source, min(event_time) AS first_time, max(event_time) AS last_time,
    lead(min(event_time)) OVER (PARTITION BY source ORDER BY spell) AS next_time,
    weather, sum(rides)::BIGINT AS rides, sum(surge_sum) / nullif(sum(surges), 0) AS avg_surge
FROM (
    SELECT *, count(*) FILTER (weather IS DISTINCT FROM weather_before)
        OVER (PARTITION BY source ORDER BY event_time) AS spell
    FROM weather_readings
)
GROUP BY source, spell, weather
