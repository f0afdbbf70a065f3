SELECT count(*) AS rows_before, 0::BIGINT AS rows_after,
    ['ride_id', 'event_time', 'source', 'destination', 'cab_type', 'name', 'distance',
        'surge_multiplier', 'temperature', 'precip_intensity', 'alert_trigger',
        'stored_at'] AS column_names
FROM live_rides
