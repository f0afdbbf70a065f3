-- Every line of the CSV export with its fields as text and as numbers, by position.
SELECT *,
    list_transform(texts, lambda text: CASE
        WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(text AS DOUBLE))
        THEN try_cast(text AS DOUBLE) END) AS numbers
FROM (
    SELECT line_id, file_name,
        CASE WHEN line IN ('', 'id,timestamp,source,destination,cab_type,product_code,name,price,'
                || 'distance,surge_multiplier,temperature,weather_note,precipIntensity,humidity')
             THEN 'skipped'
             WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*)){1,14}') THEN 'loaded'
             ELSE 'broken' END AS status,
        list_transform(
            list_transform(
                regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1),
                lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)),
            lambda text: CASE WHEN text NOT IN (
                '', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
                '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
            ) THEN text END) AS texts
    FROM history_lines
)
