-- needs: placed_diagnoses, transfusion_cohort_codes, provider_dimension, date_dimension
SELECT
    encounter_num, patient_num, concept_cd,
    (SELECT provider_cd FROM provider_dimension WHERE careunit = d.careunit) AS provider_id,
    (SELECT date_id FROM date_dimension WHERE full_date = start_time) AS start_date,
    (SELECT date_id FROM date_dimension WHERE full_date = end_time) AS end_date,
    careunit, start_time, end_time, 'N' AS valtype_cd
FROM placed_diagnoses AS d SEMI JOIN transfusion_cohort_codes USING (icd_code)
