SELECT service_tier, count(*) AS rides,
    avg(residual) AS mean_residual, stddev_samp(residual) AS stddev_residual,
    count(*) FILTER (ratio > 0.5) AS critical,
    count(*) FILTER (ratio > 0.2 AND ratio <= 0.5) AS warning,
    count(*) FILTER (ratio IS NULL OR ratio <= 0.2) AS normal
FROM (
    SELECT service_tier,
        price - round((coalesce(base_fare, 10.34) + nullif(distance, 0)
            * coalesce(rate_per_mile, 2.83) * surge_multiplier) * 100) / 100 AS residual,
        abs(residual) / nullif(price, 0) AS ratio
    FROM tiered_history
    LEFT JOIN price_rules USING (name)
)
WHERE residual IS NOT NULL
GROUP BY service_tier
