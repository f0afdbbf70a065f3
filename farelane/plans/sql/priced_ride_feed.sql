SELECT ride_id, event_time, source, name, service_tier, distance, surge_multiplier, alert_trigger,
    fare AS actual_price, dq_status
FROM priced_rides
