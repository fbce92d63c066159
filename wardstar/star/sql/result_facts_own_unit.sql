-- needs: stay_result_windows, admit_rows
SELECT
    hadm_id AS encounter_num, subject_id AS patient_num, result_name AS concept_cd, careunit,
    chartdate::TIMESTAMP AS start_time, result_value AS tval_char
FROM stay_result_windows
JOIN (SELECT DISTINCT * FROM admit_rows) USING (subject_id, hadm_id)
JOIN omr USING (subject_id, chartdate)
WHERE result_name IS NOT NULL
