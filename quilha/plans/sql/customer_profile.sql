-- Per-customer profile over current order versions and de-duplicated items.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM store_orders
    ) WHERE rn = 1
), items AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM order_items
    ) WHERE rn = 1
), lines AS (
    SELECT o.customer_id, p.category_id, i.quantity
    FROM items i
    JOIN latest o ON o.id = i.order_id
    JOIN product_variants v ON v.id = i.product_variant_id
    JOIN products p ON p.id = v.product_id
), per_customer AS (
    SELECT customer_id, MIN(created_at) AS first_order_at, MAX(created_at) AS last_order_at,
           COUNT(*) AS orders, CAST(SUM(total) AS DECIMAL(28, 2)) AS revenue
    FROM latest WHERE customer_id IS NOT NULL GROUP BY customer_id
), per_category AS (
    SELECT customer_id, category_id, SUM(quantity) AS units
    FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id, category_id
), breadth AS (
    SELECT customer_id, COUNT(category_id) AS categories
    FROM per_category GROUP BY customer_id
), favourite AS (
    SELECT customer_id, category_id AS favourite_category_id FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY units DESC NULLS LAST, category_id) AS rn
        FROM per_category
    ) WHERE rn = 1
)
SELECT pc.customer_id, pc.first_order_at, pc.last_order_at, pc.orders, pc.revenue,
       CAST(pc.revenue AS DOUBLE) / pc.orders AS avg_ticket,
       CAST(COALESCE(b.categories, 0) AS BIGINT) AS categories,
       f.favourite_category_id
FROM per_customer pc
LEFT JOIN breadth b ON b.customer_id = pc.customer_id
LEFT JOIN favourite f ON f.customer_id = pc.customer_id
