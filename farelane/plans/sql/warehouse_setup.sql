SELECT 'dim_locations' AS table_name,
    unnest(['location_name', 'lat', 'lon']) AS column_name,
    unnest(range(1, 4)) AS column_position,
    if(column_name = 'location_name', 'string', 'double') AS column_type,
    (SELECT count(*) FROM locations) AS table_rows
UNION ALL
SELECT 'stored_rides',
    unnest(['ride_id', 'event_time', 'source', 'destination', 'cab_type', 'name', 'distance',
        'surge_multiplier', 'temperature', 'precip_intensity', 'alert_trigger']),
    unnest(range(1, 12)),
    unnest(['string', 'timestamp', 'string', 'string', 'string', 'string', 'double',
        'double', 'double', 'double', 'string']),
    0
