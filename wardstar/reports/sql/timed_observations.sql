-- The accepted facts with an end, their minutes on both clocks and their start's calendar.
-- needs: checked_observations, date_dimension
SELECT
    f.*, s.shana, s.semester, s.quarter, s.chodesh, s.yom_shavua, s.shaa,
    date_sub('minute', s.full_date, e.full_date) AS elapsed_minutes,
    date_sub('minute', s.taarich_amiti, e.taarich_amiti) AS rebased_minutes
FROM checked_observations AS f
JOIN date_dimension AS s ON s.full_date = f.start_time
JOIN date_dimension AS e ON e.full_date = f.end_time
WHERE f.reasons = ''
