SELECT message_id, ride_id, event_time, source, destination, cab_type, name, distance,
    surge_multiplier, temperature, precip_intensity, alert_trigger, priority IS NOT NULL AS alerted
FROM stored_messages
