-- needs: concept_dimension, observation_fact
SELECT
    depth, node_path,
    count(DISTINCT concept_cd) AS concepts,
    count(encounter_num) AS facts,
    count(DISTINCT patient_num) AS patients
FROM (
    SELECT
        concept_cd,
        unnest([1, 2, 3]) AS depth,
        unnest([
            regexp_extract(concept_path, '^/[^/]*'),
            regexp_extract(concept_path, '^/[^/]*/[^/]*'),
            concept_path
        ]) AS node_path
    FROM concept_dimension
)
LEFT JOIN observation_fact USING (concept_cd)
GROUP BY ALL
