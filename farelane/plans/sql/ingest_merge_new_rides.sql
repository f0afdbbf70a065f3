SELECT *, false AS is_new
FROM live_rides
UNION ALL
SELECT ride_id, event_time, source, destination, cab_type, name, distance, surge_multiplier,
    temperature, precip_intensity, alert_trigger, publish_time, true
FROM stored_messages
ANTI JOIN live_rides USING (ride_id)
WHERE ride_id IS NOT NULL
