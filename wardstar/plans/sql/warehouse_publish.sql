-- needs: observation_fact, concept_dimension
SELECT
    careunit, (year(start_time) // 25 + 1927)::INT AS shana, sourcesystem_cd, valtype_cd,
    count(*) AS facts,
    count(end_time) AS ended_facts,
    count(DISTINCT encounter_num) AS stays,
    count(DISTINCT patient_num) AS patients,
    sum(quantity_num)::DECIMAL(28, 5) AS quantity
FROM observation_fact JOIN concept_dimension USING (concept_cd)
GROUP BY ALL
