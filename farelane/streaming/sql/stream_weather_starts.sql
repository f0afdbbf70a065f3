WITH up_to_date AS (
    SELECT source, event_time, stored_at, weather
    FROM listed_rides
    WHERE weather IS NOT NULL
    QUALIFY coalesce(event_time > max(event_time) OVER (
        PARTITION BY source
        ORDER BY stored_at, event_time, list_position(['FREEZING', 'RAINING', 'CLEAR'], weather)
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT source, event_time, stored_at,
    lag(weather, 1, 'CLEAR') OVER (PARTITION BY source ORDER BY event_time) AS previous_weather,
    if(weather = 'RAINING', 'STORM STARTED', 'FREEZE STARTED') AS tag
FROM up_to_date
QUALIFY weather <> 'CLEAR' AND weather <> previous_weather
