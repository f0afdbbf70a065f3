-- Live rides with the classes that follow from their own values.
SELECT *,
    CASE WHEN precip_intensity = 0 THEN 'CLEAR'
         WHEN precip_intensity > 0 AND temperature > 32 THEN 'RAINING'
         WHEN precip_intensity > 0 AND temperature <= 32 THEN 'FREEZING' END AS weather,
    isodow(event_time) <= 5 AND hour(event_time) IN (7, 8, 9, 17, 18, 19) AS is_rush_hour,
    CASE WHEN distance IS NULL OR surge_multiplier IS NULL THEN 'DQ: MISSING DATA'
         WHEN distance <= 0.2 THEN 'DQ: SHORT'
         WHEN distance >= 6 THEN 'LONG' END AS distance_tag,
    CASE WHEN distance IS NULL OR surge_multiplier IS NULL THEN 'Error: Missing Data 🚫'
         WHEN alert_trigger LIKE '%DQ%' THEN 'Warning: Data Quality ⚠️'
         ELSE 'Pass' END AS dq_status,
    CASE WHEN alert_trigger LIKE '%FREEZE%' THEN 1
         WHEN alert_trigger LIKE '%STORM%' THEN 2
         WHEN alert_trigger LIKE '%DQ%' THEN 3
         WHEN surge_multiplier >= 2 THEN 4 END::BIGINT AS priority
FROM live_rides
