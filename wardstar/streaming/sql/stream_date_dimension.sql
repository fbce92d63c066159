-- needs: date_dimension, time_values
SELECT DISTINCT date_id, full_date, taarich_amiti
FROM date_dimension JOIN time_values USING (full_date)
WHERE table_name IN ('inputevents', 'chartevents')
