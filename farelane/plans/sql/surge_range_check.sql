SELECT event_time::DATE AS ride_date, count(*) AS rides,
    count(*) FILTER (surge_multiplier IS NULL) AS missing,
    count(*) FILTER (surge_multiplier < 1) AS below_range,
    count(*) FILTER (surge_multiplier BETWEEN 1 AND 2.5) AS in_range,
    count(*) FILTER (surge_multiplier > 2.5) AS above_range,
    min(surge_multiplier) AS min_surge, max(surge_multiplier) AS max_surge
FROM live_rides
GROUP BY ride_date
