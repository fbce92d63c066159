-- needs: patient_candidates
SELECT * REPLACE (anchor_age::SMALLINT AS anchor_age)
FROM patient_candidates
WHERE coalesce(anchor_age, 0) BETWEEN 0 AND 255
    AND coalesce(anchor_year, 0) BETWEEN 0 AND 65535
    AND greatest(
        0, length(gender), length(anchor_year_group), length(ethnicity), length(insurance),
        length(language), length(marital_status)
    ) <= 255
