WITH children AS (
    SELECT 'admissions' AS child_table, subject_id FROM admissions
    UNION ALL BY NAME SELECT 'omr' AS child_table, subject_id FROM omr
    UNION ALL BY NAME SELECT 'transfers' AS child_table, subject_id, hadm_id FROM transfers
    UNION ALL BY NAME SELECT 'icustays' AS child_table, subject_id, hadm_id FROM icustays
    UNION ALL BY NAME SELECT 'pharmacy' AS child_table, subject_id, hadm_id FROM pharmacy
    UNION ALL BY NAME
    SELECT 'microbiologyevents' AS child_table, subject_id, hadm_id FROM microbiologyevents
    UNION ALL BY NAME
    SELECT 'inputevents' AS child_table, subject_id, hadm_id, itemid FROM inputevents
    UNION ALL BY NAME
    SELECT 'chartevents' AS child_table, subject_id, hadm_id, itemid, stay_id FROM chartevents
    UNION ALL BY NAME
    SELECT
        'diagnoses_icd' AS child_table, subject_id, hadm_id,
        icd_code || '_' || icd_version AS icd_code
    FROM diagnoses_icd
),
referred AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM children)
    ON COLUMNS(* EXCLUDE (child_table)) INTO NAME child_column VALUE id
),
known AS (
    SELECT 'subject_id' AS child_column, subject_id::VARCHAR AS id FROM patients
    UNION SELECT 'hadm_id', hadm_id::VARCHAR FROM admissions
    UNION SELECT 'itemid', itemid::VARCHAR FROM d_items
    UNION SELECT 'stay_id', stay_id::VARCHAR FROM icustays
    UNION SELECT 'icd_code', icd_code || '_' || icd_version FROM d_icd_diagnoses
),
expected AS (
    SELECT unnest(child_tables) AS child_table, child_column, parent_table
    FROM (
        VALUES
            ('patients', 'subject_id', [
                'admissions', 'transfers', 'inputevents', 'diagnoses_icd', 'omr', 'icustays',
                'chartevents', 'pharmacy', 'microbiologyevents'
            ]),
            ('admissions', 'hadm_id', [
                'transfers', 'inputevents', 'diagnoses_icd', 'icustays', 'chartevents', 'pharmacy',
                'microbiologyevents'
            ]),
            ('d_items', 'itemid', ['inputevents', 'chartevents']),
            ('icustays', 'stay_id', ['chartevents']),
            ('d_icd_diagnoses', 'icd_code', ['diagnoses_icd'])
    ) AS declared(parent_table, child_column, child_tables)
)
SELECT
    child_table, child_column, parent_table,
    count(id) AS checked_rows,
    count(id) FILTER (found IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (found IS NULL) AS orphan_values
FROM expected
LEFT JOIN referred USING (child_table, child_column)
LEFT JOIN (SELECT *, true AS found FROM known) USING (child_column, id)
GROUP BY ALL
