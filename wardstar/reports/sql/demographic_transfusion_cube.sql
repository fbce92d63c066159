-- needs: patients_dimension, transfusions
SELECT
    grouping(gender, ethnicity, insurance)::INT AS rolled_up, gender, ethnicity, insurance,
    count(*) AS patients,
    count(*) FILTER (transfused) AS transfused_patients,
    avg(transfused::INT) AS transfused_share
FROM (
    SELECT *, subject_id IN (SELECT subject_id FROM transfusions) AS transfused
    FROM patients_dimension
)
GROUP BY CUBE (gender, ethnicity, insurance)
HAVING count(*) > 0
