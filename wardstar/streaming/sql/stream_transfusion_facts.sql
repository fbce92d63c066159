-- needs: transfusion_candidates
SELECT
    encounter_num, patient_num, concept_cd, careunit, start_time, end_time, tval_char, quantity_num
FROM transfusion_candidates
