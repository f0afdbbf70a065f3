-- One row per message id, with its ride and the reason for rejecting it, if any.
SELECT message_id, publish_time, body, deliveries, ride.* EXCLUDE (message_id),
    CASE WHEN payload IS NULL THEN 'undecodable'
         WHEN NOT is_object THEN 'malformed_json'
         WHEN len(unknown_keys) > 0 THEN 'unknown_field'
         WHEN NOT values_fit THEN 'bad_value' END AS reason
FROM decoded_messages
LEFT JOIN (
    SELECT message_id,
        max(text) FILTER (key = 'ride_id') AS ride_id,
        max(instant) FILTER (key = 'timestamp') AS event_time,
        max(text) FILTER (key = 'source') AS source,
        max(text) FILTER (key = 'destination') AS destination,
        max(text) FILTER (key = 'cab_type') AS cab_type,
        max(text) FILTER (key = 'name') AS name,
        max(number) FILTER (key = 'distance') AS distance,
        max(number) FILTER (key = 'surge_multiplier') AS surge_multiplier,
        max(number) FILTER (key = 'temperature') AS temperature,
        max(number) FILTER (key = 'precipIntensity') AS precip_intensity,
        max(if(kind = 'ARRAY', coalesce(text, ''), text))
            FILTER (key = 'alert_trigger') AS alert_trigger,
        list(key ORDER BY key) FILTER (fits IS NULL) AS unknown_keys,
        coalesce(bool_and(fits), true) AS values_fit
    FROM payload_values
    GROUP BY message_id
) AS ride USING (message_id)
