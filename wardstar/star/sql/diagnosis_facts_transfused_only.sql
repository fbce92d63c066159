-- needs: placed_diagnoses, transfused_stays
SELECT * EXCLUDE (icd_code)
FROM placed_diagnoses
WHERE icd_code IS NOT NULL AND encounter_num IN (FROM transfused_stays)
