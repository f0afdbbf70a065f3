-- One reading per place and time, with the severest weather and the state before it.
SELECT *, lag(weather) OVER (PARTITION BY source ORDER BY event_time) AS weather_before
FROM (
    SELECT source, event_time,
        arg_max(weather, list_position(['CLEAR', 'RAINING', 'FREEZING'], weather)) AS weather,
        count(*) AS rides, sum(surge_multiplier) AS surge_sum, count(surge_multiplier) AS surges
    FROM listed_rides
    WHERE weather IS NOT NULL
    GROUP BY source, event_time
)
