-- needs: transfusions
SELECT
    hadm_id, org_name, first_found,
    max(starttime) AS last_transfusion,
    count(DISTINCT orderid) AS bags
FROM (
    SELECT hadm_id, org_name, min(coalesce(charttime, chartdate::TIMESTAMP)) AS first_found
    FROM microbiologyevents
    WHERE org_name IS NOT NULL
    GROUP BY ALL
)
JOIN transfusions USING (hadm_id)
WHERE starttime < first_found AND starttime >= first_found - INTERVAL 72 HOUR
GROUP BY ALL
