SELECT name, service_tier, count(*) AS rides, sum(cents) / 100 AS revenue, avg(fare) AS avg_fare,
    any_value(tier_avg_fare) AS tier_avg_fare
FROM (SELECT *, avg(fare) OVER (PARTITION BY service_tier) AS tier_avg_fare FROM priced_rides)
GROUP BY name, service_tier
