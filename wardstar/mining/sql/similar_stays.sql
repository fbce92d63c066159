-- needs: stay_diagnoses
WITH coded AS (
    SELECT *, count(*) OVER (PARTITION BY hadm_id) AS size FROM stay_diagnoses QUALIFY size >= 8
)
SELECT
    a.hadm_id AS hadm_id_a, b.hadm_id AS hadm_id_b,
    count(*) AS shared_diagnoses,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM coded AS a JOIN coded AS b ON a.diagnosis_cd = b.diagnosis_cd AND a.hadm_id < b.hadm_id
GROUP BY a.hadm_id, b.hadm_id, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
