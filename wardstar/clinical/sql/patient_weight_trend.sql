-- needs: daily_measurements
SELECT
    subject_id,
    count(*) AS measured_days,
    min(chartdate) AS first_date,
    max(chartdate) AS last_date,
    regr_intercept(mean, elapsed) AS start_kg,
    regr_intercept(mean, elapsed) + regr_slope(mean, elapsed) * max(elapsed) AS end_kg
FROM (
    SELECT *, (chartdate - min(chartdate) OVER (PARTITION BY subject_id)) / 365.25 AS elapsed
    FROM daily_measurements
    WHERE test = 'weight (kg)'
)
GROUP BY ALL
HAVING count(*) >= 3
