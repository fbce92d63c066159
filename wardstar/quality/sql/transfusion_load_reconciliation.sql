-- needs: transfusions, admit_rows
SELECT
    itemid,
    CASE
        WHEN starttime IS NULL THEN 'no_start'
        WHEN endtime IS NULL THEN 'no_end'
        WHEN admits IS NULL THEN 'no_admit_row'
        WHEN matches = 0 THEN 'no_unit'
        WHEN matches = 1 THEN 'once'
        ELSE 'multiplied'
    END AS outcome,
    count(*) AS events,
    coalesce(sum(matches) FILTER (endtime - starttime IS NOT NULL), 0)::BIGINT AS facts,
    sum(totalamount) AS source_ml
FROM transfusions
LEFT JOIN (
    SELECT subject_id, hadm_id, count(*) AS admits, count(careunit) AS matches
    FROM admit_rows
    GROUP BY ALL
) USING (subject_id, hadm_id)
GROUP BY ALL
