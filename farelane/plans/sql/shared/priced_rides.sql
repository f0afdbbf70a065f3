-- Listed rides with their service tier and rule price.
SELECT listed_rides.*,
    coalesce(service_tier, 'Other') AS service_tier,
    round((coalesce(base_fare, 10.34)
        + nullif(distance, 0) * coalesce(rate_per_mile, 2.83) * surge_multiplier) * 100) AS cents,
    cents / 100 AS fare
FROM listed_rides
LEFT JOIN price_rules USING (name)
LEFT JOIN car_classes USING (name)
