SELECT source, destination, count(*) AS rides, (sum(count(*)) OVER ())::BIGINT AS total_rides
FROM live_rides
WHERE source IS NOT NULL AND destination IS NOT NULL
GROUP BY source, destination
QUALIFY rides >= total_rides * 0.0015::DOUBLE
