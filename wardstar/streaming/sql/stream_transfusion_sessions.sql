-- needs: red_cell_events
WITH spaced AS (
    SELECT *, starttime - lag(starttime) OVER (PARTITION BY hadm_id ORDER BY starttime) AS pause
    FROM red_cell_events
    WHERE starttime IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 6 HOUR) OVER (PARTITION BY hadm_id ORDER BY starttime)
            AS session_number
    FROM spaced
)
SELECT
    hadm_id, min(starttime) AS first_start, max(starttime) AS last_start,
    count(*) AS events, sum(totalamount) AS volume_ml
FROM numbered
GROUP BY hadm_id, session_number
