-- needs: transfused_stays
WITH stays AS (SELECT *, hadm_id IN (FROM transfused_stays) AS transfused FROM admissions)
SELECT
    s.hadm_id, s.subject_id, n.hadm_id AS next_hadm_id,
    date_diff('second', s.dischtime, n.admittime) / 86400 AS gap_days,
    n.transfused AS next_transfused,
    coalesce(gap_days <= 30, false) AS readmitted
FROM stays AS s
LEFT JOIN stays AS n
    ON n.subject_id = s.subject_id AND n.hadm_id <> s.hadm_id AND n.admittime >= s.dischtime
WHERE s.transfused AND s.dischtime IS NOT NULL AND s.deathtime IS NULL
QUALIFY row_number() OVER (PARTITION BY s.hadm_id ORDER BY n.admittime, n.hadm_id) = 1
