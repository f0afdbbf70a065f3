SELECT * EXCLUDE (line_id),
    if(id IN (SELECT id FROM ride_history), 'updated', 'inserted') AS origin
FROM export_rides
WHERE id IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
UNION ALL
SELECT *, 'kept'
FROM ride_history
ANTI JOIN export_rides USING (id)
