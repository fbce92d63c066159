-- needs: red_cell_events, hemoglobin_readings
SELECT
    r.hadm_id, r.charttime, min(r.valuenum) AS hemoglobin,
    count(DISTINCT e.orderid) AS bags, min(e.starttime) AS first_start
FROM hemoglobin_readings AS r
LEFT JOIN red_cell_events AS e
    ON e.hadm_id = r.hadm_id AND e.starttime BETWEEN r.charttime AND r.charttime + INTERVAL 6 HOUR
WHERE r.valuenum < 7
GROUP BY ALL
