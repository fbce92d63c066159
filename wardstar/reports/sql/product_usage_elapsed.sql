-- needs: timed_observations
SELECT
    encounter_num, concept_cd,
    count(*) AS procedures_amount,
    sum(quantity_num)::DECIMAL(28, 5) AS volume_ml,
    round(sum(elapsed_minutes) / 60, 4) AS elapsed_hours,
    round(sum(rebased_minutes) / 60, 4) AS rebased_hours,
    count(*) FILTER (elapsed_minutes <> rebased_minutes) AS distorted_facts
FROM timed_observations
WHERE load_name = 'transfusion'
GROUP BY ALL
