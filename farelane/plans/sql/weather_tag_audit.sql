SELECT tag, count(alert_trigger) AS rides,
    count(*) FILTER (weather = announced) AS confirmed,
    count(*) FILTER (weather <> announced) AS contradicted,
    rides - confirmed - contradicted AS unmeasured
FROM (VALUES ('STORM STARTED', 'RAINING'), ('FREEZE STARTED', 'FREEZING')) AS tags (tag, announced)
LEFT JOIN classified_rides ON contains(alert_trigger, tag)
GROUP BY tag
