-- Admitted patients, described as on their earliest stay.
SELECT p.*, a.ethnicity, a.insurance, a.language, a.marital_status
FROM patients AS p JOIN admissions AS a USING (subject_id)
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY a.admittime NULLS FIRST, a.hadm_id) = 1
