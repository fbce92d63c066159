-- needs: table_sizes, product_usage_report
SELECT table_name, row_count FROM table_sizes
UNION ALL
SELECT 'product_usage_report', count(*) FROM product_usage_report
