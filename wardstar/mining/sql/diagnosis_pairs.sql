-- needs: transfused_stays, stay_diagnoses
WITH coded AS (
    SELECT *, count(*) OVER (PARTITION BY diagnosis_cd) AS stays
    FROM stay_diagnoses JOIN transfused_stays USING (hadm_id)
)
SELECT
    a.diagnosis_cd AS diagnosis_a, b.diagnosis_cd AS diagnosis_b,
    count(*) AS shared_stays, a.stays AS stays_a, b.stays AS stays_b,
    count(*) * (SELECT count(DISTINCT hadm_id) FROM coded) / (a.stays * b.stays) AS lift
FROM coded AS a JOIN coded AS b ON a.hadm_id = b.hadm_id AND a.diagnosis_cd < b.diagnosis_cd
GROUP BY a.diagnosis_cd, b.diagnosis_cd, a.stays, b.stays
HAVING count(*) >= 2
