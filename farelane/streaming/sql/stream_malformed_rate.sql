SELECT date_trunc('hour', publish_time) AS hour_start, count(*) AS messages,
    count(reason) AS rejected,
    count(*) FILTER (reason IN ('undecodable', 'malformed_json')) AS unreadable,
    rejected / messages AS rejected_rate, 200 * rejected > messages AS above_expected
FROM judged_messages
GROUP BY hour_start
