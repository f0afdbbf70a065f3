SELECT file_name, count(*) AS total_lines,
    count(*) FILTER (status = 'skipped') AS skipped,
    count(*) FILTER (status = 'broken') AS broken,
    count(*) FILTER (status = 'loaded') AS loaded,
    count(*) FILTER (status = 'loaded' AND numbers[8] IS NOT NULL) AS kept,
    count(*) FILTER (status = 'loaded' AND numbers[8] IS NULL) AS dropped
FROM export_lines
GROUP BY file_name
