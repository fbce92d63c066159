-- needs: transfusions, stay_diagnoses
SELECT
    itemid,
    (row_number() OVER (PARTITION BY itemid ORDER BY count(*) DESC, icd_code, icd_version))::INT
        AS place,
    icd_code, icd_version, long_title AS diagnosis_name,
    count(*) AS stays,
    count(*) / product_stays AS stay_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY itemid) AS product_stays
    FROM (SELECT DISTINCT itemid, hadm_id FROM transfusions)
)
JOIN stay_diagnoses USING (hadm_id)
LEFT JOIN d_icd_diagnoses USING (icd_code, icd_version)
GROUP BY itemid, product_stays, icd_code, icd_version, long_title
QUALIFY place <= 10
