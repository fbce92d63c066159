SELECT
    subject_id, hadm_id, shift_days,
    admittime + to_days(shift_days) AS admittime,
    dischtime + to_days(shift_days) AS dischtime,
    deathtime + to_days(shift_days) AS deathtime
FROM admissions
LEFT JOIN (
    SELECT
        subject_id,
        (try_cast(anchor_year_group[1:4] AS INT) + try_cast(anchor_year_group[8:] AS INT)) // 2
            AS real_year,
        try(make_date(real_year, 1, 1) - make_date(anchor_year, 1, 1))::INT AS shift_days
    FROM patients
    WHERE anchor_year BETWEEN 1 AND 9999
        AND regexp_full_match(anchor_year_group, '[0-9]{4} - [0-9]{4}')
) USING (subject_id)
