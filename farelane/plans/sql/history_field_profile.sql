SELECT field_name, count(line_id) AS records,
    count(line_id) - count(texts[place]) AS missing,
    if(is_number, count(texts[place]) - count(numbers[place]), 0) AS junk,
    min(numbers[place]) FILTER (is_number) AS min_value,
    max(numbers[place]) FILTER (is_number) AS max_value
FROM (
    VALUES ('id', 1, false), ('timestamp', 2, true), ('source', 3, false),
        ('destination', 4, false), ('cab_type', 5, false), ('name', 7, false), ('price', 8, true),
        ('distance', 9, true), ('surge_multiplier', 10, true), ('temperature', 11, true),
        ('precipIntensity', 13, true)
) AS fields (field_name, place, is_number)
LEFT JOIN export_lines ON status = 'loaded'
GROUP BY field_name, is_number
