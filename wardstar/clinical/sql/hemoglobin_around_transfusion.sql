-- needs: red_cell_events, hemoglobin_readings
SELECT
    hadm_id, starttime, endtime,
    max(charttime) FILTER (is_before) AS before_time,
    first(valuenum ORDER BY charttime DESC, valuenum) FILTER (is_before) AS before_value,
    min(charttime) FILTER (is_after) AS after_time,
    first(valuenum ORDER BY charttime, valuenum) FILTER (is_after) AS after_value,
    after_value - before_value AS rise
FROM (
    SELECT
        hadm_id, starttime, endtime, charttime, valuenum,
        charttime BETWEEN starttime - INTERVAL 24 HOUR AND starttime AS is_before,
        charttime > endtime AND charttime <= endtime + INTERVAL 24 HOUR AS is_after
    FROM red_cell_events LEFT JOIN hemoglobin_readings USING (hadm_id)
    WHERE endtime >= starttime
)
GROUP BY hadm_id, starttime, endtime
