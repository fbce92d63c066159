-- needs: timed_observations
WITH given AS (FROM timed_observations WHERE load_name = 'transfusion'),
grid AS (
    SELECT careunit, (slot // 24 + 1)::INT AS yom_shavua, (slot - slot // 24 * 24)::INT AS shaa
    FROM (SELECT careunit, unnest(range(168)) AS slot FROM (SELECT DISTINCT careunit FROM given))
)
SELECT
    careunit, yom_shavua, shaa,
    count(encounter_num) AS facts,
    sum(quantity_num)::DECIMAL(28, 5) AS volume_ml,
    count(encounter_num) / sum(count(encounter_num)) OVER (PARTITION BY careunit) AS unit_share
FROM grid LEFT JOIN given USING (careunit, yom_shavua, shaa)
GROUP BY careunit, yom_shavua, shaa
