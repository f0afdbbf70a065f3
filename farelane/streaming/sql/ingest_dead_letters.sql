SELECT message_id, publish_time, body, reason, deliveries
FROM judged_messages
WHERE reason IS NOT NULL
