SELECT dq_status, count(*) AS rides, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM listed_rides
GROUP BY dq_status
