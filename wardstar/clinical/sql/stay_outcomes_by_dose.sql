-- needs: red_cell_events
SELECT
    admission_type,
    CASE
        WHEN bags = 0 THEN '0'
        WHEN bags <= 2 THEN '1-2'
        WHEN bags <= 5 THEN '3-5'
        WHEN bags <= 9 THEN '6-9'
        ELSE '10+'
    END AS dose_band,
    count(*) AS stays,
    count(deathtime) AS deaths,
    count(deathtime) / count(*) AS death_share,
    avg(stay_hours) FILTER (stay_hours >= 0) AS mean_hours,
    median(stay_hours) FILTER (stay_hours >= 0) AS median_hours
FROM (
    SELECT
        *,
        date_diff('second', admittime, dischtime) / 3600 AS stay_hours,
        (SELECT count(DISTINCT orderid) FROM red_cell_events WHERE hadm_id = a.hadm_id) AS bags
    FROM admissions AS a
)
GROUP BY ALL
