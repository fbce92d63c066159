-- needs: transfusions
SELECT
    first_careunit, itemid,
    count(DISTINCT (stay_id, orderid)) AS bags,
    count(DISTINCT stay_id) AS treated_stays,
    icu_days,
    100 * bags / icu_days AS bags_per_100_days
FROM (
    SELECT
        *,
        sum(date_diff('second', intime, outtime)) OVER (PARTITION BY first_careunit) / 86400
            AS icu_days
    FROM icustays
    WHERE outtime > intime
)
JOIN transfusions USING (hadm_id)
WHERE intime <= starttime AND starttime < outtime
GROUP BY first_careunit, itemid, icu_days
