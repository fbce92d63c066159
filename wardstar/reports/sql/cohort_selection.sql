-- needs: concept_dimension, observation_fact
SELECT
    patient_num,
    count(*) AS qualifying_stays,
    first(encounter_num ORDER BY first_red_cells, encounter_num) AS index_encounter,
    min(first_red_cells) AS index_time
FROM (
    SELECT
        patient_num, encounter_num,
        min(start_time) FILTER (folded = 'packed red blood cells') AS first_red_cells,
        bool_or(contains(folded, 'bleeding')) AS bled,
        bool_or(folded = 'pooled platelets') AS got_platelets
    FROM observation_fact
    JOIN (SELECT concept_cd, lower(rtrim(name_char, ' ')) AS folded FROM concept_dimension)
        USING (concept_cd)
    GROUP BY ALL
)
WHERE first_red_cells IS NOT NULL AND bled AND NOT got_platelets
GROUP BY patient_num
