WITH rides AS (
    SELECT name, source, weather, distance, true AS is_live FROM classified_rides
    UNION ALL
    SELECT name, source,
        CASE WHEN precip_intensity = 0 THEN 'CLEAR'
             WHEN precip_intensity > 0 AND temperature > 32 THEN 'RAINING'
             WHEN precip_intensity > 0 AND temperature <= 32 THEN 'FREEZING' END,
        distance, false
    FROM ride_history
), gaps AS (
    SELECT feature, count(*) FILTER (NOT is_live) AS past,
        abs(count(*) FILTER (is_live) / nullif((SELECT count(*) FROM live_rides), 0)
            - past / nullif((SELECT count(*) FROM ride_history), 0)) AS gap
    FROM (
        SELECT is_live, unnest(['name', 'source', 'weather', 'distance']) AS feature,
            unnest([name, source, weather, (floor(distance) + 0)::VARCHAR]) AS category
        FROM rides
    )
    GROUP BY feature, category
)
SELECT feature, count(past) AS categories, count(*) FILTER (past = 0) AS new_categories,
    sum(gap) / 2 AS total_variation, max(gap) AS largest_gap
FROM (SELECT unnest(['name', 'source', 'weather', 'distance']) AS feature)
LEFT JOIN gaps USING (feature)
GROUP BY feature
