-- One row per message id. DuckDB also takes NaN and trailing commas for JSON, so those are
-- looked for in the text outside the strings.
SELECT *,
    coalesce(try(json_type(payload)) = 'OBJECT' AND NOT regexp_matches(
        regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]'), false
    ) AS is_object
FROM (
    SELECT message_id, publish_time, body, count(*) AS deliveries,
        CASE WHEN regexp_full_match(body,
                '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
             THEN try(decode(from_base64(body))) END AS payload
    FROM ride_messages
    GROUP BY message_id, publish_time, body
)
