SELECT source, lat, lon, demand_level, count(*) AS rides,
    sum(cents) / 100 AS revenue, avg(fare) AS avg_fare,
    CASE WHEN sum(cents) IS NOT NULL
         THEN rank() OVER (ORDER BY sum(cents) DESC NULLS LAST) END AS revenue_rank
FROM priced_rides
GROUP BY source, lat, lon, demand_level
