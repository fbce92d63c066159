-- needs: hemoglobin_around_transfusion, hemoglobin_readings
SELECT
    careunit,
    count(*) AS transfusions,
    count(*) FILTER (hemoglobin IS NULL) AS unmeasured,
    count(*) FILTER (hemoglobin < 7) AS restrictive,
    count(*) FILTER (hemoglobin >= 7 AND hemoglobin < 8) AS borderline,
    count(*) FILTER (hemoglobin >= 8) AS liberal,
    avg(hemoglobin) AS mean_hemoglobin
FROM (
    SELECT
        (
            SELECT first(valuenum ORDER BY charttime DESC, valuenum)
            FROM hemoglobin_readings
            WHERE hadm_id = h.hadm_id AND valuenum > 0 AND valuenum <= 25
                AND charttime BETWEEN h.starttime - INTERVAL 24 HOUR AND h.starttime
        ) AS hemoglobin,
        (
            SELECT first(careunit ORDER BY intime DESC, transfer_id DESC)
            FROM transfers
            WHERE hadm_id = h.hadm_id AND careunit IS NOT NULL
                AND intime <= h.starttime AND (outtime <= h.starttime) IS NOT TRUE
        ) AS careunit
    FROM hemoglobin_around_transfusion AS h
)
GROUP BY careunit
