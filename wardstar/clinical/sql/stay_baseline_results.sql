-- needs: daily_measurements
SELECT
    a.hadm_id,
    max(chartdate) FILTER (test = 'weight (kg)') AS weight_date,
    arg_max(mean, chartdate) FILTER (test = 'weight (kg)') AS weight_kg,
    max(chartdate) FILTER (test = 'height (cm)') AS height_date,
    arg_max(mean, chartdate) FILTER (test = 'height (cm)') AS height_cm,
    max(chartdate) FILTER (test = 'resting pulse') AS pulse_date,
    arg_max(mean, chartdate) FILTER (test = 'resting pulse') AS pulse
FROM admissions AS a
LEFT JOIN daily_measurements AS m
    ON m.subject_id = a.subject_id
    AND m.chartdate::TIMESTAMP BETWEEN a.admittime - INTERVAL 2 YEAR AND a.admittime
GROUP BY ALL
