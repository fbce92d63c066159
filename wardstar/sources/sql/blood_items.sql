-- Items given at least once under a blood category.
SELECT *
FROM d_items AS i
WHERE EXISTS (
    SELECT 1 FROM inputevents AS e
    WHERE e.itemid = i.itemid AND contains(lower(e.ordercategoryname), 'blood')
)
