-- needs: transfused_stays
SELECT
    d.icd_code,
    count(DISTINCT t.hadm_id) AS transfused_stays,
    count(DISTINCT d.hadm_id) - count(DISTINCT t.hadm_id) AS other_stays
FROM diagnoses_icd AS d LEFT JOIN transfused_stays AS t ON t.hadm_id = d.hadm_id
WHERE d.icd_code IS NOT NULL
GROUP BY d.icd_code
HAVING count(t.hadm_id) > 0
