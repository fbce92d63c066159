-- needs: latest_result_date, provider_dimension, date_dimension
SELECT
    hadm_id AS encounter_num, subject_id AS patient_num, result_name AS concept_cd,
    (SELECT provider_cd FROM provider_dimension WHERE careunit = l.careunit) AS provider_id,
    (SELECT date_id FROM date_dimension WHERE full_date = l.chartdate) AS start_date,
    careunit, chartdate::TIMESTAMP AS start_time, 'T' AS valtype_cd, result_value AS tval_char
FROM latest_result_date AS l JOIN omr USING (subject_id, chartdate)
WHERE result_name IS NOT NULL
