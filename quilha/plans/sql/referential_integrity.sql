-- Null and dangling references per foreign key.
SELECT 'order_items.order_id' AS reference, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE order_id IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM store_orders WHERE id IS NOT NULL)) AS broken
FROM order_items
UNION ALL
SELECT 'order_items.product_variant_id' AS reference, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE product_variant_id IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE product_variant_id IS NOT NULL AND product_variant_id NOT IN (SELECT id FROM product_variants WHERE id IS NOT NULL)) AS broken
FROM order_items
UNION ALL
SELECT 'product_variants.product_id' AS reference, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE product_id IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)) AS broken
FROM product_variants
UNION ALL
SELECT 'products.category_id' AS reference, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE category_id IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories WHERE id IS NOT NULL)) AS broken
FROM products
UNION ALL
SELECT 'categories.parent_category_id' AS reference, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE parent_category_id IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE parent_category_id IS NOT NULL AND parent_category_id NOT IN (SELECT id FROM categories WHERE id IS NOT NULL)) AS broken
FROM categories
UNION ALL
SELECT 'store_orders.customer_id' AS reference, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE customer_id IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)) AS broken
FROM store_orders
UNION ALL
SELECT 'payments.order_id' AS reference, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE order_id IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM store_orders WHERE id IS NOT NULL)) AS broken
FROM payments
