-- needs: date_dimension
SELECT
    taarich_amiti,
    count(*) AS source_times,
    count(*) FILTER (corrected_date <> full_date) AS leap_day_times,
    min(full_date) AS first_source,
    max(full_date) AS last_source
FROM date_dimension
GROUP BY ALL
HAVING count(*) > 1
