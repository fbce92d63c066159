SELECT e.*
FROM inputevents AS e JOIN d_items AS i USING (itemid)
WHERE lower(rtrim(i.label, ' ')) = 'packed red blood cells'
