-- needs: admissions_dim, patients_dimension, checked_observations
SELECT
    hadm_id, subject_id, gender, anchor_age,
    date_diff('second', admittime, dischtime) / 3600 AS stay_hours,
    count(DISTINCT concept_cd) FILTER (load_name = 'result') AS result_names,
    count(DISTINCT concept_cd) FILTER (load_name = 'diagnosis') AS diagnoses,
    count(DISTINCT concept_cd) FILTER (load_name = 'transfusion') AS products,
    count(*) FILTER (load_name = 'transfusion') AS transfusions,
    sum(quantity_num)::DECIMAL(28, 5) AS volume_ml,
    min(start_time) FILTER (load_name = 'transfusion') AS first_transfusion
FROM admissions_dim
LEFT JOIN patients_dimension USING (subject_id)
LEFT JOIN (FROM checked_observations WHERE reasons = '') ON encounter_num = hadm_id
GROUP BY ALL
