-- needs: transfusions
SELECT DISTINCT hadm_id FROM transfusions
