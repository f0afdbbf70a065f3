-- The last value of each key of each payload. `fits` is null for a key outside the schema.
SELECT *,
    CASE WHEN key IN ('ride_id', 'source', 'destination', 'cab_type', 'name')
             THEN kind IN ('NULL', 'VARCHAR')
         WHEN key = 'timestamp' THEN kind = 'NULL' OR instant IS NOT NULL
         WHEN key IN ('distance', 'surge_multiplier', 'temperature', 'precipIntensity')
             THEN kind = 'NULL' OR number IS NOT NULL
         WHEN key = 'alert_trigger' THEN kind IN ('NULL', 'VARCHAR')
             OR kind = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(value, '$[*]'))
    END AS fits
FROM (
    SELECT message_id, key, value, entry.type AS kind,
        if(kind = 'ARRAY', array_to_string(value ->> '$[*]', ', '), value ->> '$') AS text,
        CASE WHEN kind <> 'ARRAY'
                AND regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(text AS DOUBLE))
             THEN try_cast(text AS DOUBLE) END AS number,
        CASE WHEN kind = 'VARCHAR' AND text NOT LIKE '0000%'
                AND regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             THEN try_cast(text || '+00' AS TIMESTAMPTZ) END AS instant
    FROM decoded_messages, json_each(if(is_object, payload, '{}')) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY message_id, key)
)
