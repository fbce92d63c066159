-- needs: checked_observations
WITH required AS (
    SELECT ['encounter_num', 'patient_num', 'concept_cd', 'provider_id', 'start_date'] AS names
),
cells AS (
    SELECT
        load_name, encounter_num,
        unnest((FROM required)) AS column_name,
        unnest([
            encounter_num IS NULL, patient_num IS NULL, concept_cd IS NULL,
            contains(reasons, 'provider'), start_time IS NULL
        ]) AS missing
    FROM checked_observations
    WHERE oversized IS NOT TRUE
    UNION ALL BY NAME
    SELECT load_name, unnest((FROM required)) AS column_name
    FROM (VALUES ('result'), ('diagnosis'), ('transfusion')) AS loads(load_name)
)
SELECT
    load_name, column_name,
    count(missing) AS checked_rows,
    count(*) FILTER (missing) AS null_rows,
    count(DISTINCT encounter_num) FILTER (missing) AS stays_affected
FROM cells
GROUP BY ALL
