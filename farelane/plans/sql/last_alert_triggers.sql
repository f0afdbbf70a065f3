SELECT row_number() OVER (
        ORDER BY event_time DESC, stored_at DESC, ride_id, source, alert_trigger
    ) AS feed_position, ride_id, event_time, source, alert_trigger
FROM listed_rides
WHERE alert_trigger <> ''
QUALIFY feed_position <= 5
