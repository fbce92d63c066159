-- needs: transfusions
SELECT e.orderid, e.hadm_id, e.itemid, e.starttime, t.transfer_id, t.careunit
FROM (SELECT *, row_number() OVER () AS event FROM transfusions) AS e
LEFT JOIN (FROM transfers WHERE careunit IS NOT NULL) AS t
    ON t.hadm_id = e.hadm_id
    AND t.intime <= e.starttime
    AND e.starttime < coalesce(t.outtime, TIMESTAMP 'infinity')
QUALIFY row_number() OVER (PARTITION BY e.event ORDER BY t.intime DESC, t.transfer_id DESC) = 1
