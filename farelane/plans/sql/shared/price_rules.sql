-- The least-squares line of price on distance for each car class.
SELECT name,
    round(slope * 100) / 100 AS rate_per_mile,
    round((mean_price - slope * mean_distance) * 100) / 100 AS base_fare,
    rides
FROM (
    SELECT name, avg(price) AS mean_price, avg(distance) AS mean_distance, count(*) AS rides,
        CASE WHEN count(DISTINCT distance) > 1 THEN regr_slope(price, distance) END AS slope
    FROM ride_history
    WHERE price > 0 AND distance > 0
    GROUP BY name
)
