SELECT message_id, ride_id,
    CASE WHEN reason IS NOT NULL THEN 'rejected'
         WHEN row_number() OVER (PARTITION BY ride_id, reason ORDER BY publish_time, message_id) = 1
             THEN 'stored'
         ELSE 'duplicate' END AS outcome,
    reason,
    if(reason = 'missing_field', lacking, NULL) AS missing_fields,
    outcome = 'stored' AND alerts AS alerted
FROM (
    SELECT message_id, publish_time, if(judged.reason IS NULL, judged.ride_id, NULL) AS ride_id,
        list_filter([
            if(coalesce(judged.ride_id, '') = '', 'ride_id', NULL),
            if(event_time IS NULL, 'timestamp', NULL),
            if(coalesce(source, '') = '', 'source', NULL),
            if(coalesce(name, '') = '', 'name', NULL)
        ], lambda key: key IS NOT NULL) AS lacking,
        coalesce(judged.reason, if(len(lacking) > 0, 'missing_field', NULL)) AS reason,
        coalesce(surge_multiplier >= 2 OR regexp_matches(alert_trigger, 'DQ|STORM|FREEZE'), false)
            AS alerts
    FROM judged_messages AS judged
)
