-- Exact repeats and first-column keys with differing rows, per table.
SELECT 'store_orders' AS table_name, r AS "rows", d AS distinct_rows, r - d AS repeated_rows, k AS keys, ck AS conflicting_keys FROM (
    SELECT (SELECT COUNT(*) FROM store_orders) AS r,
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM store_orders)) AS d,
           (SELECT COUNT(DISTINCT id) FROM store_orders) AS k,
           (SELECT COUNT(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM store_orders) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2)) AS ck
)
UNION ALL
SELECT 'order_items' AS table_name, r AS "rows", d AS distinct_rows, r - d AS repeated_rows, k AS keys, ck AS conflicting_keys FROM (
    SELECT (SELECT COUNT(*) FROM order_items) AS r,
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items)) AS d,
           (SELECT COUNT(DISTINCT id) FROM order_items) AS k,
           (SELECT COUNT(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM order_items) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2)) AS ck
)
UNION ALL
SELECT 'payments' AS table_name, r AS "rows", d AS distinct_rows, r - d AS repeated_rows, k AS keys, ck AS conflicting_keys FROM (
    SELECT (SELECT COUNT(*) FROM payments) AS r,
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payments)) AS d,
           (SELECT COUNT(DISTINCT id) FROM payments) AS k,
           (SELECT COUNT(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM payments) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2)) AS ck
)
UNION ALL
SELECT 'customers' AS table_name, r AS "rows", d AS distinct_rows, r - d AS repeated_rows, k AS keys, ck AS conflicting_keys FROM (
    SELECT (SELECT COUNT(*) FROM customers) AS r,
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS d,
           (SELECT COUNT(DISTINCT id) FROM customers) AS k,
           (SELECT COUNT(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM customers) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2)) AS ck
)
UNION ALL
SELECT 'products' AS table_name, r AS "rows", d AS distinct_rows, r - d AS repeated_rows, k AS keys, ck AS conflicting_keys FROM (
    SELECT (SELECT COUNT(*) FROM products) AS r,
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products)) AS d,
           (SELECT COUNT(DISTINCT id) FROM products) AS k,
           (SELECT COUNT(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM products) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2)) AS ck
)
UNION ALL
SELECT 'product_variants' AS table_name, r AS "rows", d AS distinct_rows, r - d AS repeated_rows, k AS keys, ck AS conflicting_keys FROM (
    SELECT (SELECT COUNT(*) FROM product_variants) AS r,
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_variants)) AS d,
           (SELECT COUNT(DISTINCT id) FROM product_variants) AS k,
           (SELECT COUNT(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM product_variants) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2)) AS ck
)
UNION ALL
SELECT 'categories' AS table_name, r AS "rows", d AS distinct_rows, r - d AS repeated_rows, k AS keys, ck AS conflicting_keys FROM (
    SELECT (SELECT COUNT(*) FROM categories) AS r,
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM categories)) AS d,
           (SELECT COUNT(DISTINCT id) FROM categories) AS k,
           (SELECT COUNT(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM categories) WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2)) AS ck
)
UNION ALL
SELECT 'landing_lines' AS table_name, r AS "rows", d AS distinct_rows, r - d AS repeated_rows, k AS keys, ck AS conflicting_keys FROM (
    SELECT (SELECT COUNT(*) FROM landing_lines) AS r,
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM landing_lines)) AS d,
           (SELECT COUNT(DISTINCT path) FROM landing_lines) AS k,
           (SELECT COUNT(*) FROM (SELECT path FROM (SELECT DISTINCT * FROM landing_lines) WHERE path IS NOT NULL GROUP BY path HAVING COUNT(*) >= 2)) AS ck
)
