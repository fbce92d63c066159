SELECT
    itemid, starttime::DATE AS start_day, label,
    count(*) AS events,
    sum(totalamount) AS volume_ml,
    count(*) FILTER (storetime > starttime + INTERVAL 24 HOUR) AS late_events
FROM inputevents LEFT JOIN d_items USING (itemid)
WHERE starttime IS NOT NULL
GROUP BY ALL
