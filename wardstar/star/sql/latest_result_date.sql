-- needs: stay_result_windows, admit_rows
SELECT subject_id, hadm_id, careunit, chartdate, results_in_window
FROM stay_result_windows
JOIN (SELECT DISTINCT subject_id, careunit FROM admit_rows) USING (subject_id)
