SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS rides,
    count(*) FILTER (distance_tag = 'DQ: MISSING DATA') AS missing,
    count(*) FILTER (distance_tag = 'DQ: SHORT') AS too_short,
    missing / rides AS missing_rate, 50 * missing > rides AS above_expected
FROM classified_rides
WHERE event_time IS NOT NULL
GROUP BY hour_start
