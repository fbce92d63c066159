-- needs: table_sizes
SELECT table_name AS object_name, 'table' AS kind, row_count, column_count FROM table_sizes
UNION ALL
SELECT unnest(['admittime_v', 'dischtime_v', 'deathtime_v']), 'view', row_count, column_count
FROM table_sizes
WHERE table_name = 'date_dimension'
UNION ALL
SELECT 'admissions_v', 'view', count(*), 13 FROM admissions
