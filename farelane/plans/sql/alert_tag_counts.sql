SELECT tag,
    CASE WHEN tag LIKE '%DQ%' THEN 'data_quality'
         WHEN regexp_matches(tag, 'STORM|FREEZE|WEATHER') THEN 'weather'
         WHEN regexp_matches(tag, 'RUSH HOUR|HOT ZONE|LONG') THEN 'business'
         ELSE 'other' END AS tag_group,
    count(*) AS rides, count(*) / (SELECT count(*) FROM live_rides) AS share
FROM (
    SELECT unnest(list_distinct(
        list_transform(string_split(alert_trigger, ','), lambda piece: trim(piece, ' ')))) AS tag
    FROM live_rides
)
WHERE tag <> ''
GROUP BY tag
