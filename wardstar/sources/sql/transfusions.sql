-- Every administration of a blood item.
-- needs: blood_items
SELECT e.* FROM inputevents AS e SEMI JOIN blood_items USING (itemid)
