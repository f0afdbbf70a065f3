SELECT reason, coalesce(unknown_keys[1], bad_key) AS faulty_key, count(*) AS messages,
    min(publish_time) AS first_seen, max(publish_time) AS last_seen,
    min(message_id) AS example_message_id
FROM judged_messages
LEFT JOIN (
    SELECT message_id,
        arg_min(key, list_position([
            'ride_id', 'timestamp', 'source', 'destination', 'cab_type', 'name', 'distance',
            'surge_multiplier', 'temperature', 'precipIntensity', 'alert_trigger'
        ], key)) AS bad_key
    FROM payload_values
    WHERE NOT fits
    GROUP BY message_id
) USING (message_id)
WHERE reason IS NOT NULL
GROUP BY reason, faulty_key
