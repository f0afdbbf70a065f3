SELECT source, event_time, coalesce(weather_before, 'CLEAR') AS previous_weather,
    if(weather = 'RAINING', 'STORM STARTED', 'FREEZE STARTED') AS tag
FROM weather_readings
WHERE weather <> 'CLEAR' AND weather IS DISTINCT FROM weather_before
