SELECT ride_date, status AS dq_status, count(*) AS rides,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY ride_date) AS pct
FROM (
    SELECT ride_date,
        CASE WHEN distance IS NULL OR surge_multiplier IS NULL THEN 'Error: Missing Data 🚫'
             WHEN distance <= 0 THEN 'Error: Zero Distance 🚫'
             WHEN surge_multiplier >= 3 THEN 'Warning: Max Surge 📈'
             WHEN alert_trigger LIKE '%DQ: SHORT%' THEN 'Warning: Data Quality ⚠️'
             ELSE 'Pass' END AS status
    FROM listed_rides
)
GROUP BY ride_date, status
