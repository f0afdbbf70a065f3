SELECT row_number() OVER (
        ORDER BY event_time DESC NULLS LAST, ride_id, source, destination, cab_type, name, distance,
            surge_multiplier, temperature, precip_intensity, alert_trigger, stored_at
    ) AS feed_position, *
FROM live_rides
QUALIFY feed_position <= 10
