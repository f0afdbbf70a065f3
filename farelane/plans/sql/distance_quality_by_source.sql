SELECT source, count(*) AS rides,
    count(*) FILTER (distance IS NULL) AS missing,
    count(*) FILTER (distance <= 0.2) AS too_short,
    count(*) FILTER (distance >= 6) AS long_trips,
    rides - missing - too_short - long_trips AS normal,
    (missing + too_short) / rides AS fault_rate
FROM live_rides
GROUP BY source
