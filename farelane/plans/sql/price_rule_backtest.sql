WITH rules AS (
    SELECT name,
        CASE WHEN count(DISTINCT distance) > 1 THEN regr_slope(price, distance) END AS slope,
        round(slope * 100) / 100 AS rate,
        round((avg(price) - slope * avg(distance)) * 100) / 100 AS base
    FROM ride_history
    WHERE price > 0 AND distance > 0 AND event_time < '2018-12-14'
    GROUP BY name
), errors AS (
    SELECT price, price - round((coalesce(base, 10.34)
        + nullif(distance, 0) * coalesce(rate, 2.83) * surge_multiplier) * 100) / 100 AS error
    FROM ride_history
    LEFT JOIN rules USING (name)
    WHERE event_time >= '2018-12-14' AND error IS NOT NULL
)
SELECT count(*) AS test_rows, avg(abs(error)) AS mae, avg(error * error) AS mse,
    median(abs(error)) AS median_abs_error,
    100 * avg(abs(error / nullif(price, 0))) AS mape_pct,
    1 - mse / nullif(var_pop(price), 0) AS r2_score,
    1 - var_pop(error) / nullif(var_pop(price), 0) AS explained_variance
FROM errors
