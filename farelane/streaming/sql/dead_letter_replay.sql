SELECT message_id, ride_id, event_time, source, destination, cab_type, name, distance,
    surge_multiplier, temperature, precip_intensity, alert_trigger, unknown_keys AS dropped_keys
FROM judged_messages
ANTI JOIN stored_messages USING (ride_id)
WHERE reason = 'unknown_field' AND values_fit
QUALIFY ride_id IS NULL
    OR row_number() OVER (PARTITION BY ride_id ORDER BY publish_time, message_id) = 1
