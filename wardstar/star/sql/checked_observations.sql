-- The three loads, each row with the reasons for which the fact table refuses it, or ''.
-- needs: result_facts, diagnosis_facts, transfusion_candidates
-- needs: concept_dimension, admissions_dim, patients_dimension, provider_dimension
SELECT
    *,
    concat_ws(
        ',',
        if(concept_cd IN (SELECT concept_cd FROM concept_dimension), NULL, 'concept'),
        if(encounter_num IN (SELECT hadm_id FROM admissions_dim), NULL, 'encounter'),
        if(oversized, 'measure', NULL),
        if(patient_num IN (SELECT subject_id FROM patients_dimension), NULL, 'patient'),
        if(careunit IN (SELECT careunit FROM provider_dimension), NULL, 'provider'),
        if(start_time IS NULL, 'start', NULL),
        if(length(tval_char) > 255, 'text', NULL)
    ) AS reasons
FROM (
    SELECT 'transfusion' AS load_name, * FROM transfusion_candidates
    UNION ALL BY NAME
    SELECT 'diagnosis' AS load_name, * FROM diagnosis_facts
    UNION ALL BY NAME
    SELECT 'result' AS load_name, * FROM result_facts
)
