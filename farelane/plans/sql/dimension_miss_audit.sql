SELECT lookup, missed_value, count(*) AS rides,
    min(stored_at) AS first_seen, max(stored_at) AS last_seen
FROM (
    SELECT 'location' AS lookup, source AS missed_value, stored_at
    FROM live_rides ANTI JOIN locations ON source = location_name
    UNION ALL
    SELECT 'service_tier', name, stored_at
    FROM live_rides ANTI JOIN car_classes USING (name)
    UNION ALL
    SELECT 'price_rule', name, stored_at
    FROM live_rides ANTI JOIN (
        SELECT name FROM ride_history
        WHERE price > 0 AND distance > 0
        GROUP BY name HAVING count(DISTINCT distance) >= 2
    ) USING (name)
)
GROUP BY lookup, missed_value
