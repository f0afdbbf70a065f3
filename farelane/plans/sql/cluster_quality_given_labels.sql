WITH coordinates AS (
    SELECT vec_id, label, unnest(range(64)) AS axis, unnest(embedding)::DOUBLE AS value
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64
        AND len(list_filter(embedding, lambda number: isfinite(number))) = 64
), centres AS (
    SELECT label, axis, avg(value) AS mean FROM coordinates GROUP BY label, axis
), distances AS (
    SELECT label, sum((value - mean) ** 2) AS squared
    FROM coordinates
    JOIN centres USING (label, axis)
    GROUP BY vec_id, label
), clusters AS (
    SELECT label, count(*) AS points, avg(sqrt(squared)) AS scatter,
        (SELECT list(mean ORDER BY axis) FROM centres WHERE centres.label = distances.label) AS centre
    FROM distances
    GROUP BY label
)
SELECT *, avg(worst_ratio) OVER () AS davies_bouldin_index,
    (SELECT avg(squared) FROM distances) AS mean_squared_distance
FROM (
    SELECT label, points, scatter, (
        SELECT max((own.scatter + other.scatter) / list_distance(own.centre, other.centre))
        FROM clusters AS other
        WHERE other.centre <> own.centre
    ) AS worst_ratio
    FROM clusters AS own
)
