SELECT bin_number, lower_edge, upper_edge, count(distance) AS rides,
    count(distance) / nullif(sum(count(distance)) OVER (), 0) AS share
FROM (
    SELECT bin_number,
        CASE WHEN bin_number > 0 THEN (50 * bin_number - 48) / 100 END AS lower_edge,
        CASE WHEN bin_number < 17 THEN (50 * bin_number + 2) / 100 END AS upper_edge
    FROM range(18) AS bins (bin_number)
)
LEFT JOIN ride_history ON CASE bin_number
    WHEN 0 THEN distance < upper_edge
    WHEN 16 THEN distance BETWEEN lower_edge AND upper_edge
    WHEN 17 THEN distance > lower_edge
    ELSE distance >= lower_edge AND distance < upper_edge END
GROUP BY bin_number, lower_edge, upper_edge
