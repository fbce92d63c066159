SELECT c.hadm_id, c.charttime, c.valuenum
FROM chartevents AS c JOIN d_items AS i USING (itemid)
WHERE lower(rtrim(i.label, ' ')) = 'hemoglobin' AND c.valuenum IS NOT NULL
