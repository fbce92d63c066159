-- needs: red_cell_events
WITH bags AS (
    SELECT hadm_id, orderid, min(starttime) AS started
    FROM red_cell_events
    WHERE starttime IS NOT NULL
    GROUP BY ALL
),
windows AS (
    SELECT b.hadm_id, b.orderid, b.started, count(*) AS recent
    FROM bags AS b JOIN bags AS other USING (hadm_id)
    WHERE other.started <= b.started AND other.started > b.started - INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT
    hadm_id,
    min(started) FILTER (recent >= 10) AS reached_at,
    max(recent) AS peak_bags,
    first(started ORDER BY recent DESC, started) AS peak_at,
    count(*) AS total_bags
FROM windows
GROUP BY hadm_id
HAVING peak_bags >= 10
