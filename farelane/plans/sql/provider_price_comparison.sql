SELECT service_tier, cab_type, count(*) AS rides, avg(price) AS avg_price,
    median(price) AS median_price, sum(price) / sum(distance) AS price_per_mile,
    sum(price) / sum(distance)
        / (sum(sum(price)) OVER tier / sum(sum(distance)) OVER tier) AS price_index
FROM tiered_history
WHERE price > 0 AND distance > 0
GROUP BY service_tier, cab_type
WINDOW tier AS (PARTITION BY service_tier)
