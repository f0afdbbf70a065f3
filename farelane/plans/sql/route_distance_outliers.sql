SELECT ride_id, event_time, source, destination, distance, usual_distance, history_rides,
    CASE WHEN distance < usual_distance / 2 THEN 'short'
         WHEN distance > usual_distance * 2 THEN 'long' END AS finding
FROM live_rides
JOIN (
    SELECT source, destination, count(*) AS history_rides,
        list(distance ORDER BY distance)[(count(*) + 1) // 2] AS usual_distance
    FROM ride_history
    WHERE distance > 0
    GROUP BY source, destination
) USING (source, destination)
WHERE finding IS NOT NULL
