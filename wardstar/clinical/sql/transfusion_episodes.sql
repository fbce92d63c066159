-- needs: transfusions
WITH runs AS (FROM transfusions WHERE endtime >= starttime),
openings AS (
    SELECT DISTINCT hadm_id, starttime AS episode_start
    FROM runs AS r
    WHERE NOT EXISTS (
        SELECT 1 FROM runs AS earlier
        WHERE earlier.hadm_id = r.hadm_id
            AND earlier.starttime < r.starttime
            AND r.starttime <= earlier.endtime + INTERVAL 6 HOUR
    )
),
placed AS (
    SELECT
        r.*, o.episode_start,
        max(r.endtime) OVER (
            PARTITION BY r.hadm_id ORDER BY r.starttime
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered_until
    FROM runs AS r
    ASOF JOIN openings AS o ON o.hadm_id = r.hadm_id AND r.starttime >= o.episode_start
)
SELECT
    hadm_id,
    (row_number() OVER (PARTITION BY hadm_id ORDER BY episode_start))::INT AS episode_number,
    episode_start,
    max(endtime) AS episode_end,
    count(DISTINCT orderid) AS bags,
    count(DISTINCT itemid) AS products,
    sum(greatest(0, date_diff('second', greatest(starttime, covered_until), endtime)))::BIGINT
        AS active_seconds
FROM placed
GROUP BY hadm_id, episode_start
