-- needs: checked_observations
SELECT load_name, encounter_num, patient_num, concept_cd, careunit, start_time, tval_char, reasons
FROM checked_observations
WHERE reasons <> ''
