-- Every diagnosis row with what its lookups find, once per admit row.
-- needs: admit_rows, admissions_dim, diagnoses_dimension
SELECT
    hadm_id AS encounter_num, subject_id AS patient_num, diagnosis_cd AS concept_cd, careunit,
    admittime AS start_time, dischtime AS end_time, icd_code
FROM diagnoses_icd
LEFT JOIN diagnoses_dimension USING (icd_code, icd_version)
LEFT JOIN admissions_dim USING (subject_id, hadm_id)
LEFT JOIN admit_rows USING (subject_id, hadm_id)
