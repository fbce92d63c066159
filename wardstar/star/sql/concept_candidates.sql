-- needs: blood_product_dim, diagnoses_dimension
SELECT 1 AS precedence, 'hospital' AS origin, 'items' AS branch, itemid::VARCHAR AS code, label
FROM blood_product_dim
UNION ALL
SELECT 2, 'stage_area_1', 'diagnoses_dimension', diagnosis_cd, diagnosis_name
FROM diagnoses_dimension
UNION ALL
SELECT DISTINCT 3, 'hospital', 'omr', result_name, result_name FROM omr
