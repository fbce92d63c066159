-- needs: time_values
SELECT
    table_name, column_name,
    count(full_date) AS filled_rows,
    count(DISTINCT full_date) AS distinct_times,
    count(DISTINCT full_date) FILTER (holders = 1) AS exclusive_times,
    min(full_date) AS earliest,
    max(full_date) AS latest
FROM time_values
LEFT JOIN (
    SELECT full_date, count(DISTINCT (table_name, column_name)) AS holders
    FROM time_values
    GROUP BY ALL
) USING (full_date)
GROUP BY ALL
