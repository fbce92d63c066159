-- Per limit, a list with one entry for each row: true if the value breaks it, null for a null.
-- A row of nulls keeps the limits of an empty table in the result.
WITH verdicts AS (
    SELECT
        'admissions' AS table_name,
        list(length(COLUMNS('_location$|^(insurance|language|marital_status|ethnicity)$')) > 255)
    FROM (FROM admissions UNION ALL BY NAME SELECT NULL AS padding)
    UNION ALL BY NAME
    SELECT
        'patients' AS table_name,
        list(length(COLUMNS(['gender', 'anchor_year_group'])) > 255),
        list(anchor_age NOT BETWEEN 0 AND 255) AS anchor_age,
        list(anchor_year NOT BETWEEN 0 AND 65535) AS anchor_year
    FROM (FROM patients UNION ALL BY NAME SELECT NULL AS padding)
    UNION ALL BY NAME
    SELECT
        'd_items' AS table_name,
        list(length(COLUMNS('abbreviation|linksto|category|unitname|param_type')) > 255)
    FROM (FROM d_items UNION ALL BY NAME SELECT NULL AS padding)
    UNION ALL BY NAME
    SELECT
        'transfers' AS table_name,
        list(length(eventtype) > 50) AS eventtype,
        list(length(careunit) > 1000) AS careunit
    FROM (FROM transfers UNION ALL BY NAME SELECT NULL AS padding)
    UNION ALL BY NAME
    SELECT
        'd_icd_diagnoses' AS table_name,
        list(length(icd_code || '_' || icd_version) > 10) AS icd_code,
        list(length(long_title) > 1000) AS long_title
    FROM (FROM d_icd_diagnoses UNION ALL BY NAME SELECT NULL AS padding)
    UNION ALL BY NAME
    SELECT
        'omr' AS table_name,
        list(length(result_name) > 50) AS result_name,
        list(length(result_value) > 255) AS result_value
    FROM (FROM omr UNION ALL BY NAME SELECT NULL AS padding)
    UNION ALL BY NAME
    SELECT
        'inputevents' AS table_name,
        list(length(ordercategoryname) > 255) AS ordercategoryname,
        list(abs(COLUMNS('amount$|rate$|^patientweight$')) >= 1e13)
    FROM (FROM inputevents UNION ALL BY NAME SELECT NULL AS padding)
)
SELECT
    table_name, column_name,
    list_count(broken) AS checked_rows,
    len([verdict FOR verdict IN broken IF verdict]) AS violations
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE broken)
