SELECT service_tier, is_rush_hour, count(*) AS priced_rides,
    count(*) FILTER (surge_multiplier > 1) AS surged_rides, sum(fare) AS revenue,
    sum(cents - calm_cents) / 100 AS uplift, uplift / nullif(revenue, 0) AS uplift_share
FROM (
    SELECT priced_rides.*,
        round((coalesce(base_fare, 10.34) + distance * coalesce(rate_per_mile, 2.83)) * 100)
            AS calm_cents
    FROM priced_rides
    LEFT JOIN price_rules USING (name)
    WHERE fare IS NOT NULL
)
GROUP BY service_tier, is_rush_hour
