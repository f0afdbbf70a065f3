SELECT ride_date, source, count(*) AS rides,
    count(*) FILTER (stored_at < '2019-02-11') AS first_load_rides, sum(cents) / 100 AS revenue
FROM priced_rides
GROUP BY ride_date, source
