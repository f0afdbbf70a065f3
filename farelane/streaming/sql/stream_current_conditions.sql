SELECT source, count(*) OVER (PARTITION BY source) AS rides, event_time, temperature,
    precip_intensity, surge_multiplier, weather
FROM listed_rides
QUALIFY row_number() OVER (
    PARTITION BY source
    ORDER BY event_time DESC, stored_at DESC, temperature DESC NULLS LAST,
        precip_intensity DESC NULLS LAST, surge_multiplier DESC NULLS LAST) = 1
