SELECT tag,
    count(stored_at) FILTER (deserved AND carried) AS agreed,
    count(stored_at) FILTER (deserved AND NOT carried) AS untagged,
    count(stored_at) FILTER (NOT deserved AND carried) AS falsely_tagged,
    count(stored_at) FILTER (NOT deserved AND NOT carried) AS unaffected
FROM (
    SELECT tag, stored_at, distance_tag IS NOT DISTINCT FROM tag AS deserved,
        coalesce(contains(alert_trigger, tag), false) AS carried
    FROM (SELECT unnest(['DQ: MISSING DATA', 'DQ: SHORT', 'LONG']) AS tag)
    LEFT JOIN classified_rides ON true
)
GROUP BY tag
