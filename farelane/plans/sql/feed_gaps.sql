SELECT lag(event_time) OVER (ORDER BY event_time) AS gap_start, event_time AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS seconds
FROM live_rides
WHERE event_time IS NOT NULL
QUALIFY seconds >= 600
