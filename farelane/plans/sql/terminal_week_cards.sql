SELECT ride_date, count(*) AS rides, sum(cents) / 100 AS revenue, avg(surge_multiplier) AS avg_surge
FROM priced_rides
WHERE ride_date BETWEEN '2019-02-05' AND '2019-02-11'
    AND service_tier = 'everyday' AND source = 'Orvane Terminal'
GROUP BY ride_date
