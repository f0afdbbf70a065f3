SELECT ride_id, event_time, source, demand_level, is_rush_hour, weather,
    nullif(concat_ws(', ',
        CASE WHEN is_rush_hour THEN 'RUSH HOUR' END,
        CASE WHEN weather IN ('RAINING', 'FREEZING') THEN 'WEATHER' END,
        CASE WHEN demand_level = 'high' THEN 'HOT ZONE' END,
        distance_tag), '') AS context_tags
FROM listed_rides
