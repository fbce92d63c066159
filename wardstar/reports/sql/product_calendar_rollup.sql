-- needs: timed_observations
SELECT
    5 - bit_count(grouping(concept_cd, shana, semester, quarter, chodesh))::INT AS depth,
    concept_cd, shana, semester, quarter, chodesh,
    count(*) AS facts,
    count(DISTINCT encounter_num) AS stays,
    sum(quantity_num)::DECIMAL(28, 5) AS volume_ml
FROM timed_observations
WHERE load_name = 'transfusion'
GROUP BY ROLLUP (concept_cd, shana, semester, quarter, chodesh)
HAVING count(*) > 0
