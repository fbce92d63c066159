-- needs: time_values
SELECT
    date_diff('second', TIMESTAMP '0001-01-01', full_date) + 1 AS date_id,
    full_date,
    full_date - to_days((strftime(full_date, '%m-%d') = '02-29')::INT) AS corrected_date,
    corrected_date + to_years((year(full_date) // 25 + 1927 - year(full_date))::INT)
        AS taarich_amiti,
    year(taarich_amiti)::INT AS shana,
    month(taarich_amiti)::INT AS chodesh,
    day(taarich_amiti)::INT AS yom,
    hour(taarich_amiti)::INT AS shaa,
    minute(taarich_amiti)::INT AS daka,
    dayofweek(taarich_amiti)::INT + 1 AS yom_shavua,
    (chodesh + 2) // 3 AS quarter,
    (chodesh + 5) // 6 AS semester
FROM (SELECT DISTINCT full_date FROM time_values WHERE full_date IS NOT NULL)
