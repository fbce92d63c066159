-- needs: stay_diagnoses
WITH RECURSIVE coded AS (
    SELECT *, count(*) OVER (PARTITION BY diagnosis_cd) AS stays FROM stay_diagnoses
),
linked AS (
    SELECT a.diagnosis_cd AS one, b.diagnosis_cd AS other
    FROM coded AS a JOIN coded AS b ON a.hadm_id = b.hadm_id AND a.diagnosis_cd <> b.diagnosis_cd
    GROUP BY a.diagnosis_cd, b.diagnosis_cd, a.stays, b.stays
    HAVING count(*) >= 3 AND 10 * count(*) >= a.stays + b.stays - count(*)
),
reachable(diagnosis_cd, reached) AS (
    SELECT diagnosis_cd, diagnosis_cd FROM coded
    UNION
    SELECT diagnosis_cd, other FROM reachable JOIN linked ON one = reached
)
SELECT
    diagnosis_cd, min(reached) AS cluster_cd, count(*) AS cluster_size,
    (SELECT count(*) FROM linked WHERE one = diagnosis_cd) AS links
FROM reachable
GROUP BY diagnosis_cd
