-- needs: transfusions, transfused_stays, stay_diagnoses
WITH RECURSIVE total AS (SELECT count(*) FROM transfused_stays),
common AS (
    FROM (
        SELECT hadm_id, 'item:' || itemid AS member FROM transfusions
        UNION
        SELECT hadm_id, 'dx:' || diagnosis_cd
        FROM stay_diagnoses JOIN transfused_stays USING (hadm_id)
    )
    QUALIFY 100 * count(*) OVER (PARTITION BY member) >= greatest((FROM total), 500)
),
subsets(hadm_id, members, last_member, set_size) AS (
    SELECT hadm_id, member, member, 1 FROM common
    UNION ALL
    SELECT hadm_id, members || '|' || member, member, set_size + 1
    FROM subsets JOIN common USING (hadm_id)
    WHERE member > last_member AND set_size < 4
)
SELECT members, set_size, count(*) AS stays, count(*) / (FROM total) AS support
FROM subsets
GROUP BY members, set_size
HAVING count(*) >= 5 AND 100 * count(*) >= (FROM total)
