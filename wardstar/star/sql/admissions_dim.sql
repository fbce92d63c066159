SELECT subject_id, hadm_id, admittime, dischtime, deathtime, admission_location, discharge_location
FROM admissions
WHERE greatest(0, length(admission_location), length(discharge_location)) <= 255
