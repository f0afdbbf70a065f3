-- The export's well-formed lines that have a price.
SELECT line_id, texts[1] AS id,
    CASE WHEN numbers[2] >= 0 AND numbers[2] < 4e9
         THEN to_timestamp(floor(numbers[2])) END AS event_time,
    texts[5] AS cab_type, texts[7] AS name, numbers[8] AS price, numbers[9] AS distance,
    numbers[10] AS surge_multiplier, texts[3] AS source, texts[4] AS destination,
    numbers[11] AS temperature, numbers[13] AS precip_intensity
FROM export_lines
WHERE status = 'loaded' AND numbers[8] IS NOT NULL
