SELECT event_time::DATE AS alert_date, priority, count(*) AS alerts,
    count(*) FILTER (surge_multiplier >= 2) AS high_surge, count(DISTINCT source) AS sources,
    count(*) / any_value(rides_that_day) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY event_time::DATE) AS rides_that_day FROM classified_rides)
WHERE priority IS NOT NULL
GROUP BY alert_date, priority
