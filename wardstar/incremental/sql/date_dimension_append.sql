-- needs: date_dimension, time_values
SELECT
    date_id, full_date, taarich_amiti,
    min(if(table_name IN ('admissions', 'transfers', 'inputevents', 'omr'), 1, 2)) AS upload_id
FROM date_dimension JOIN time_values USING (full_date)
GROUP BY ALL
