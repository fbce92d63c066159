-- needs: observation_fact
SELECT
    encounter_num,
    count(*) AS facts,
    count(*) FILTER (valtype_cd = 'T') AS text_facts,
    sum(quantity_num)::DECIMAL(28, 5) AS quantity,
    min(start_time) AS first_start,
    max(start_time) AS last_start
FROM observation_fact
GROUP BY ALL
