-- Each stay's distinct, fully coded diagnoses.
SELECT DISTINCT hadm_id, icd_code, icd_version, icd_code || '_' || icd_version AS diagnosis_cd
FROM diagnoses_icd
WHERE icd_code IS NOT NULL AND icd_version IS NOT NULL
