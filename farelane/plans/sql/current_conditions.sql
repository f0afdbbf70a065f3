SELECT
    first(weather ORDER BY event_time DESC, stored_at DESC, weather)
        FILTER (weather IS NOT NULL) AS weather,
    max(event_time) FILTER (weather IS NOT NULL) AS weather_time,
    first(alert_trigger ORDER BY event_time DESC, stored_at DESC, alert_trigger)
        FILTER (alert_trigger <> '') AS alert_trigger,
    max(event_time) FILTER (alert_trigger <> '') AS alert_time
FROM listed_rides
