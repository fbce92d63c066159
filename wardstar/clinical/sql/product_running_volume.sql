-- needs: transfusions, date_dimension
SELECT
    *,
    sum(volume_ml) OVER (PARTITION BY itemid ORDER BY rebased_start) AS running_ml,
    sum(volume_ml) OVER (PARTITION BY itemid, year(rebased_start) ORDER BY rebased_start)
        AS year_to_date_ml
FROM (
    SELECT itemid, taarich_amiti AS rebased_start, sum(coalesce(totalamount, 0)) AS volume_ml
    FROM transfusions JOIN date_dimension ON full_date = starttime
    GROUP BY ALL
)
