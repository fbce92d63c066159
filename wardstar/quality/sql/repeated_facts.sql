-- needs: observation_fact
SELECT
    encounter_num, concept_cd, start_time,
    count(*) AS facts,
    count(DISTINCT careunit) AS units,
    count(DISTINCT f) AS distinct_facts,
    count(DISTINCT struct_update(f, careunit := '', provider_id := 0)) AS distinct_observations
FROM observation_fact AS f
GROUP BY ALL
HAVING count(*) > 1
