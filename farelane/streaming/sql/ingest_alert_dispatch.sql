SELECT message_id, ride_id, event_time, source, surge_multiplier, alert_trigger, priority,
    [3447003, 15105570, 16776960, 15158332][priority]::BIGINT AS color,
    ['❄️ WEATHER ALERT: FREEZING', '⛈️ WEATHER ALERT: STORM', '🚫 DATA QUALITY ISSUE',
        '🚨 HIGH SURGE DETECTED'][priority] AS title
FROM stored_messages
WHERE priority IS NOT NULL
