SELECT source,
    time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(minutes_earlier) AS window_start,
    count(*) AS rides, avg(surge_multiplier) AS avg_surge, max(surge_multiplier) AS max_surge,
    count(*) FILTER (surge_multiplier >= 2) AS high_surge_rides
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_earlier FROM listed_rides)
WHERE surge_multiplier IS NOT NULL
GROUP BY source, window_start
