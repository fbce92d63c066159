-- needs: admissions_dim, patients_dimension, date_dimension, diagnoses_dimension
-- needs: provider_dimension, blood_product_dim, concept_dimension, observation_fact
SELECT 'admissions_dim' AS table_name, count(*) AS row_count, 7 AS column_count FROM admissions_dim
UNION ALL SELECT 'patients_dimension', count(*), 9 FROM patients_dimension
UNION ALL SELECT 'date_dimension', count(*), 12 FROM date_dimension
UNION ALL SELECT 'diagnoses_dimension', count(*), 4 FROM diagnoses_dimension
UNION ALL SELECT 'provider_dimension', count(*), 3 FROM provider_dimension
UNION ALL SELECT 'blood_product_dim', count(*), 9 FROM blood_product_dim
UNION ALL SELECT 'concept_dimension', count(*), 8 FROM concept_dimension
UNION ALL SELECT 'observation_fact', count(*), 21 FROM observation_fact
