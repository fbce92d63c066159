-- needs: timed_observations, concept_dimension
SELECT
    encounter_num,
    count(*) AS procedures_amount,
    sum(quantity_num)::DECIMAL(28, 5) AS total_product_to_admission_ml,
    round(sum(rebased_minutes) / 60, 4) AS total_procedures_time_hours
FROM timed_observations JOIN concept_dimension USING (concept_cd)
WHERE lower(rtrim(name_char, ' ')) = 'packed red blood cells'
GROUP BY ALL
