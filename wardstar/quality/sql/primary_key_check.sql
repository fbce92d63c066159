WITH keyed AS (
    SELECT 'patients' AS table_name, [subject_id::VARCHAR] AS parts, hash(t) AS whole
    FROM patients AS t
    UNION ALL SELECT 'admissions', [hadm_id::VARCHAR], hash(t) FROM admissions AS t
    UNION ALL SELECT 'd_items', [itemid::VARCHAR], hash(t) FROM d_items AS t
    UNION ALL SELECT 'transfers', [transfer_id::VARCHAR], hash(t) FROM transfers AS t
    UNION ALL SELECT 'inputevents', [orderid::VARCHAR], hash(t) FROM inputevents AS t
    UNION ALL
    SELECT 'd_icd_diagnoses', [icd_code, icd_version::VARCHAR], hash(t) FROM d_icd_diagnoses AS t
    UNION ALL
    SELECT 'diagnoses_icd', [hadm_id::VARCHAR, icd_code, icd_version::VARCHAR], hash(t)
    FROM diagnoses_icd AS t
    UNION ALL
    SELECT 'omr', [subject_id::VARCHAR, chartdate::VARCHAR, result_name], hash(t) FROM omr AS t
)
SELECT
    table_name,
    array_to_string([coalesce(part, '<null>') FOR part IN parts], '|') AS key_text,
    count(*) AS row_count,
    count(DISTINCT whole) AS distinct_rows,
    list_count(parts) < len(parts) AS has_null
FROM keyed
GROUP BY table_name, parts
HAVING row_count > 1 OR has_null
