-- Rows and columns per table plus a grand total of rows.
WITH per AS (
    SELECT 'store_orders' AS table_name, COUNT(*) AS n, (SELECT COUNT(*) FROM (DESCRIBE store_orders)) AS c FROM store_orders
    UNION ALL SELECT 'order_items' AS table_name, COUNT(*) AS n, (SELECT COUNT(*) FROM (DESCRIBE order_items)) AS c FROM order_items
    UNION ALL SELECT 'payments' AS table_name, COUNT(*) AS n, (SELECT COUNT(*) FROM (DESCRIBE payments)) AS c FROM payments
    UNION ALL SELECT 'customers' AS table_name, COUNT(*) AS n, (SELECT COUNT(*) FROM (DESCRIBE customers)) AS c FROM customers
    UNION ALL SELECT 'products' AS table_name, COUNT(*) AS n, (SELECT COUNT(*) FROM (DESCRIBE products)) AS c FROM products
    UNION ALL SELECT 'product_variants' AS table_name, COUNT(*) AS n, (SELECT COUNT(*) FROM (DESCRIBE product_variants)) AS c FROM product_variants
    UNION ALL SELECT 'categories' AS table_name, COUNT(*) AS n, (SELECT COUNT(*) FROM (DESCRIBE categories)) AS c FROM categories
    UNION ALL SELECT 'landing_lines' AS table_name, COUNT(*) AS n, (SELECT COUNT(*) FROM (DESCRIBE landing_lines)) AS c FROM landing_lines
)
SELECT table_name, CAST(n AS BIGINT) AS "rows", CAST(c AS BIGINT) AS "columns" FROM per
UNION ALL
SELECT NULL, CAST(SUM(n) AS BIGINT), NULL FROM per
