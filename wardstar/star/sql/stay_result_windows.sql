-- Each stay's latest test date, and its number of results, from two years before it to discharge.
SELECT subject_id, a.hadm_id, max(o.chartdate) AS chartdate, count(*) AS results_in_window
FROM admissions AS a JOIN omr AS o USING (subject_id)
WHERE o.chartdate::TIMESTAMP BETWEEN a.admittime - INTERVAL 2 YEAR AND a.dischtime
GROUP BY ALL
