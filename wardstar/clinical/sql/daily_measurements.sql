-- The mean of each patient's readable results per test and date.
SELECT
    subject_id, chartdate, lower(rtrim(result_name, ' ')) AS test,
    avg(try_cast(trim(result_value, ' ') AS DOUBLE)) AS mean
FROM omr
WHERE regexp_full_match(trim(result_value, ' '), '[0-9]{1,9}(\.[0-9]+)?')
GROUP BY ALL
