-- needs: transfusions
SELECT
    t.itemid, lower(rtrim(p.medication, ' ')) AS medication,
    count(DISTINCT t.orderid) AS bags,
    count(DISTINCT p.pharmacy_id) AS pharmacy_orders,
    count(DISTINCT hadm_id) AS stays
FROM transfusions AS t JOIN pharmacy AS p USING (hadm_id)
WHERE p.medication IS NOT NULL
    AND t.starttime < t.endtime AND p.starttime < p.stoptime
    AND t.starttime < p.stoptime AND p.starttime < t.endtime
GROUP BY ALL
