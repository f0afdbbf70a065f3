SELECT dimension, category, count(*) AS rides,
    count(*) / (SELECT count(*) FROM ride_history) AS share,
    rank() OVER (PARTITION BY dimension ORDER BY count(*) DESC) AS popularity_rank
FROM (
    SELECT unnest(['cab_type', 'name', 'source', 'destination']) AS dimension,
        unnest([cab_type, name, source, destination]) AS category
    FROM ride_history
)
GROUP BY dimension, category
