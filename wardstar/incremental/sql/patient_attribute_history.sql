WITH flagged AS (
    SELECT
        *,
        [ethnicity, insurance, language, marital_status] AS attributes,
        attributes IS DISTINCT FROM lag(attributes) OVER by_admission AS changed
    FROM admissions
    WHERE admittime IS NOT NULL
    WINDOW by_admission AS (PARTITION BY subject_id ORDER BY admittime, hadm_id)
),
numbered AS (
    SELECT *, (sum(changed::INT) OVER by_admission)::INT AS version_number
    FROM flagged
    WINDOW by_admission AS (PARTITION BY subject_id ORDER BY admittime, hadm_id)
)
SELECT
    subject_id, version_number, ethnicity, insurance, language, marital_status,
    min(admittime) AS valid_from,
    lead(min(admittime)) OVER (PARTITION BY subject_id ORDER BY version_number) AS valid_to,
    count(*) AS stays
FROM numbered
GROUP BY subject_id, version_number, ethnicity, insurance, language, marital_status
