-- needs: date_dimension
SELECT
    subject_id, hadm_id,
    (SELECT taarich_amiti FROM date_dimension WHERE full_date = a.admittime) AS admittime,
    (SELECT taarich_amiti FROM date_dimension WHERE full_date = a.dischtime) AS dischtime,
    (SELECT taarich_amiti FROM date_dimension WHERE full_date = a.deathtime) AS deathtime,
    a.* EXCLUDE (subject_id, hadm_id, admittime, dischtime, deathtime, edregtime, edouttime)
FROM admissions AS a
