-- needs: patient_candidates, admit_rows, blood_items, concept_candidates, checked_observations
WITH verdicts AS (
    SELECT 'admissions_dim' AS table_name, length(COLUMNS('_location$')) > 255 FROM admissions
    UNION ALL BY NAME
    SELECT
        'patients_dimension' AS table_name,
        length(COLUMNS(* EXCLUDE (subject_id, anchor_age, anchor_year))) > 255,
        anchor_age NOT BETWEEN 0 AND 255 AS anchor_age,
        anchor_year NOT BETWEEN 0 AND 65535 AS anchor_year
    FROM patient_candidates
    UNION ALL BY NAME
    SELECT
        'diagnoses_dimension' AS table_name,
        length(icd_code || '_' || icd_version) > 10 AS diagnosis_cd,
        length(icd_code) > 10 AS icd_code,
        length(long_title) > 1000 AS diagnosis_name
    FROM d_icd_diagnoses
    UNION ALL BY NAME
    SELECT 'provider_dimension' AS table_name, length(careunit) > 1000 AS careunit
    FROM (SELECT DISTINCT careunit FROM admit_rows)
    UNION ALL BY NAME
    SELECT
        'blood_product_dim' AS table_name,
        length(COLUMNS('abbreviation|linksto|category|unitname|param_type')) > 255
    FROM blood_items
    UNION ALL BY NAME
    SELECT
        'concept_dimension' AS table_name,
        (length(code) <= 50) IS NOT TRUE AS concept_cd,
        (length('/' || origin || '/' || branch || '/' || code) <= 700) IS NOT TRUE AS concept_path,
        length(label) > 2000 AS name_char,
        precedence > min(precedence) OVER (PARTITION BY code) AS repeated_key
    FROM concept_candidates
),
rejected AS (
    SELECT table_name, list(reason) AS reasons
    FROM (
        UNPIVOT (SELECT *, row_number() OVER () AS candidate FROM verdicts)
        ON COLUMNS(* EXCLUDE (table_name, candidate)) INTO NAME reason VALUE broken
    )
    WHERE broken
    GROUP BY table_name, candidate
    UNION ALL
    SELECT 'observation_fact', string_split(reasons, ',')
    FROM checked_observations
    WHERE reasons <> ''
)
SELECT table_name, reason, count(*) AS quarantined_rows, count(*) FILTER (sole) AS sole_reason_rows
FROM (SELECT table_name, unnest(reasons) AS reason, len(reasons) = 1 AS sole FROM rejected)
GROUP BY ALL
