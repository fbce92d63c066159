-- needs: blood_items
SELECT *
FROM blood_items
WHERE greatest(
    0, length(abbreviation), length(linksto), length(category), length(unitname), length(param_type)
) <= 255
