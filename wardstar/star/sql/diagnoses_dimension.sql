SELECT
    icd_code || '_' || icd_version AS diagnosis_cd, icd_code, icd_version,
    long_title AS diagnosis_name
FROM d_icd_diagnoses
WHERE length(diagnosis_cd) <= 10 AND coalesce(length(long_title), 0) <= 1000
