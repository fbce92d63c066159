-- needs: table_sizes, patient_candidates, concept_candidates, checked_observations
SELECT
    table_name,
    offered - row_count AS violations,
    bool_and(offered = row_count) OVER () AS published
FROM table_sizes
JOIN (
    SELECT 'admissions_dim' AS table_name, count(*) AS offered FROM admissions
    UNION ALL SELECT 'patients_dimension', count(*) FROM patient_candidates
    UNION ALL SELECT 'date_dimension', count(*) FROM date_dimension
    UNION ALL SELECT 'diagnoses_dimension', count(*) FROM d_icd_diagnoses
    UNION ALL
    SELECT 'provider_dimension', count(DISTINCT coalesce(careunit, 'discharge')) FROM admit_rows
    UNION ALL SELECT 'blood_product_dim', count(*) FROM blood_items
    UNION ALL SELECT 'concept_dimension', count(*) FROM concept_candidates
    UNION ALL SELECT 'observation_fact', count(*) FROM checked_observations
) USING (table_name)
