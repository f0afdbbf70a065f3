WITH splits AS (
    SELECT *,
        CASE WHEN event_time IS NULL THEN 'no_time'
             WHEN location_name IS NULL THEN 'unknown_source'
             WHEN event_time < '2018-12-14' THEN 'train'
             ELSE 'test' END AS split_name
    FROM ride_history
    LEFT JOIN locations ON source = location_name
), leaked AS (
    SELECT id FROM splits WHERE split_name = 'train'
    INTERSECT
    SELECT id FROM splits WHERE split_name = 'test'
)
SELECT split_name, count(*) AS rides, count(*) / sum(count(*)) OVER () AS share,
    min(event_time) AS first_time, max(event_time) AS last_time, avg(price) AS avg_price,
    count(DISTINCT splits.id) AS distinct_ids, count(DISTINCT leaked.id) AS leaked_ids
FROM splits
LEFT JOIN leaked ON splits.id = leaked.id
GROUP BY split_name
