SELECT
    *,
    first_value(spelling) OVER (alike ORDER BY row_count DESC, spelling) AS usual_spelling
FROM (
    SELECT source_column, lower(rtrim(spelling, ' ')) AS folded, spelling, count(*) AS row_count
    FROM (
        SELECT 'transfers.eventtype' AS source_column, eventtype AS spelling FROM transfers
        UNION ALL SELECT 'transfers.careunit', careunit FROM transfers
        UNION ALL SELECT 'omr.result_name', result_name FROM omr
        UNION ALL SELECT 'diagnoses_icd.icd_code', icd_code FROM diagnoses_icd
    )
    WHERE spelling IS NOT NULL
    GROUP BY ALL
)
WINDOW alike AS (PARTITION BY source_column, folded)
QUALIFY count(*) OVER alike > 1
