SELECT minute_start, count(*) AS rides, avg(surge_multiplier) AS avg_surge,
    min(surge_multiplier) AS min_surge, max(surge_multiplier) AS max_surge,
    sum(sum(surge_multiplier)) OVER last_day / sum(count(*)) OVER last_day AS trend_24h
FROM (SELECT date_trunc('minute', event_time) AS minute_start, surge_multiplier FROM listed_rides)
WHERE surge_multiplier IS NOT NULL
GROUP BY minute_start
WINDOW last_day AS (ORDER BY minute_start RANGE INTERVAL 1439 MINUTES PRECEDING)
