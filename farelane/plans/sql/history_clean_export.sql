SELECT * EXCLUDE (line_id) REPLACE (strftime(event_time, '%Y-%m-%d %H:%M:%S') AS event_time)
FROM export_rides
