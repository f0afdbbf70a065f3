-- The earliest accepted message of each ride, with its alert priority.
SELECT *,
    CASE WHEN alert_trigger LIKE '%FREEZE%' THEN 1
         WHEN alert_trigger LIKE '%STORM%' THEN 2
         WHEN alert_trigger LIKE '%DQ%' THEN 3
         WHEN surge_multiplier >= 2 THEN 4 END::BIGINT AS priority
FROM judged_messages
WHERE reason IS NULL
QUALIFY ride_id IS NULL
    OR row_number() OVER (PARTITION BY ride_id ORDER BY publish_time, message_id) = 1
