-- needs: transfusions
SELECT
    orderid, hadm_id, itemid, totalamount, lower_quartile, upper_quartile,
    CASE
        WHEN totalamount < lower_quartile - 3 * (upper_quartile - lower_quartile) THEN 'low'
        WHEN totalamount > upper_quartile + 3 * (upper_quartile - lower_quartile) THEN 'high'
    END AS side
FROM transfusions
JOIN (
    SELECT
        itemid,
        list_sort(list(totalamount))[(count(*) + 3) // 4] AS lower_quartile,
        list_sort(list(totalamount))[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM transfusions
    WHERE totalamount IS NOT NULL
    GROUP BY itemid
) USING (itemid)
WHERE side IS NOT NULL
