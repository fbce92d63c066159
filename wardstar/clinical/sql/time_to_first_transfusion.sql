-- needs: transfusions
SELECT
    admission_type, stays, timed_stays,
    waits[(timed_stays + 1) // 2] AS median_minutes,
    waits[(timed_stays * 9 + 9) // 10] AS p90_minutes,
    list_avg(waits) AS mean_minutes
FROM (
    SELECT
        admission_type, count(*) AS stays, count(wait) AS timed_stays,
        list(wait ORDER BY wait NULLS LAST) AS waits
    FROM (
        SELECT admission_type, date_sub('minute', admittime, min(starttime)) AS wait
        FROM admissions LEFT JOIN transfusions USING (hadm_id)
        GROUP BY hadm_id, admission_type, admittime
    )
    GROUP BY admission_type
)
