SELECT * EXCLUDE (content),
    count(*) OVER ride AS copies,
    count(DISTINCT content) OVER ride > 1 AS conflicting
FROM (
    SELECT *, to_json(row(ride_id, event_time, source, destination, cab_type, name, distance,
        surge_multiplier, temperature, precip_intensity, alert_trigger))::VARCHAR AS content
    FROM live_rides
)
WINDOW ride AS (PARTITION BY ride_id, if(ride_id IS NULL, content, NULL))
QUALIFY row_number() OVER (ride ORDER BY stored_at, event_time, source, destination, cab_type, name,
    distance, surge_multiplier, temperature, precip_intensity, alert_trigger) = 1
