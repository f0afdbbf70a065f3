SELECT ride_id, event_time, source, name, lat, lon, distance, surge_multiplier,
    fare AS actual_price, dq_status
FROM priced_rides
