-- needs: transfused_stays, stay_diagnoses
WITH population AS (
    SELECT *, count(*) OVER () AS all_stays, count_if(transfused) OVER () AS all_transfused
    FROM (SELECT hadm_id, hadm_id IN (FROM transfused_stays) AS transfused FROM admissions)
)
SELECT
    icd_code, icd_version,
    count(*) AS stays,
    count(*) FILTER (transfused) AS transfused_stays,
    avg(transfused::INT) AS transfused_share,
    transfused_share * (all_stays - stays) / nullif(all_transfused - count_if(transfused), 0)
        AS relative_risk
FROM population JOIN stay_diagnoses USING (hadm_id)
GROUP BY icd_code, icd_version, all_stays, all_transfused
