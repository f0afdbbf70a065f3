SELECT publish_time::DATE AS publish_date,
    sum(deliveries)::BIGINT AS deliveries,
    sum(deliveries - 1)::BIGINT AS redeliveries,
    count(reason) AS dead_letters,
    count(*) FILTER (reason IS NULL AND NOT is_stored) AS duplicate_rides,
    count(*) FILTER (is_stored) AS stored_rides
FROM (
    SELECT *, message_id IN (SELECT message_id FROM stored_messages) AS is_stored
    FROM judged_messages
)
GROUP BY publish_date
