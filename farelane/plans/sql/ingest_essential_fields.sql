SELECT message_id, publish_time, ride_id,
    list_filter([
        if(coalesce(ride_id, '') = '', 'ride_id', NULL),
        if(event_time IS NULL, 'timestamp', NULL),
        if(coalesce(source, '') = '', 'source', NULL),
        if(coalesce(name, '') = '', 'name', NULL)
    ], lambda key: key IS NOT NULL) AS missing_fields
FROM judged_messages
WHERE reason IS NULL AND len(missing_fields) > 0
