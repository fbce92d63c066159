SELECT
    hadm_id, latest.transfer_id, latest.eventtype, latest.careunit, latest.intime, admit_unit,
    movements
FROM (
    SELECT
        hadm_id,
        last(t ORDER BY intime, transfer_id) AS latest,
        first(careunit ORDER BY intime, transfer_id)
            FILTER (lower(rtrim(eventtype, ' ')) = 'admit') AS admit_unit,
        count(DISTINCT transfer_id) AS movements
    FROM transfers AS t
    WHERE hadm_id IS NOT NULL AND intime IS NOT NULL
    GROUP BY hadm_id
)
