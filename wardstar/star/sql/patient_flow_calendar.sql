-- needs: date_dimension
SELECT
    shana, chodesh, yom, yom_shavua,
    count(*) AS time_points,
    sum((SELECT count(*) FROM admissions WHERE admittime = full_date))::BIGINT AS admitted,
    sum((SELECT count(*) FROM admissions WHERE dischtime = full_date))::BIGINT AS discharged,
    sum((SELECT count(*) FROM admissions WHERE deathtime = full_date))::BIGINT AS died
FROM date_dimension
GROUP BY shana, chodesh, yom, yom_shavua
