-- needs: red_cell_events, date_dimension
SELECT
    hadm_id AS encounter_num,
    count(*) AS procedures_amount,
    sum(totalamount) AS total_product_to_admission_ml,
    round(sum(date_sub('minute', s.taarich_amiti, e.taarich_amiti)) / 60, 4)
        AS total_procedures_time_hours
FROM red_cell_events
JOIN date_dimension AS s ON s.full_date = starttime
JOIN date_dimension AS e ON e.full_date = endtime
GROUP BY hadm_id
