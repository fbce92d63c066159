-- needs: transfused_stays, stay_diagnoses
WITH RECURSIVE links AS (
    SELECT hadm_id, diagnosis_cd, hadm_id IN (FROM transfused_stays) AS transfused
    FROM stay_diagnoses
),
scores(step, hadm_id, transfused, affinity) AS (
    SELECT DISTINCT 0, hadm_id, transfused, transfused::DOUBLE FROM links
    UNION ALL
    SELECT step + 1, hadm_id, transfused, 0.15 * transfused::DOUBLE + 0.85 * avg(diagnosis_value)
    FROM (
        SELECT *, avg(affinity) OVER (PARTITION BY diagnosis_cd) AS diagnosis_value
        FROM scores JOIN links USING (hadm_id, transfused)
        WHERE step < 10
    )
    GROUP BY step, hadm_id, transfused
)
SELECT hadm_id, transfused, affinity FROM scores WHERE step = 10
