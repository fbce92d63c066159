-- needs: date_dimension
SELECT row_number() OVER (ORDER BY full_date) AS date_id, full_date FROM date_dimension
