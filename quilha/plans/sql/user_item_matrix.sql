-- Customer by product 0/1 matrix for the ten products with the most buyers.
WITH lines AS (
    SELECT o.id AS order_id, o.customer_id, o.channel, o.status, o.total AS order_total, o.created_at,
           i.id AS item_id, i.product_variant_id, i.quantity, i.line_total,
           p.id AS product_id, p.name AS product_name, p.category_id
    FROM order_items i
    JOIN store_orders o ON o.id = i.order_id
    JOIN product_variants v ON v.id = i.product_variant_id
    JOIN products p ON p.id = v.product_id
), pairs AS (
    SELECT DISTINCT customer_id, product_id FROM lines WHERE customer_id IS NOT NULL
), counts AS (
    SELECT product_id, COUNT(*) AS buyers FROM pairs GROUP BY product_id
)
, top AS (
    SELECT product_id, row_number() OVER (ORDER BY buyers DESC, product_id) AS pos
    FROM counts ORDER BY buyers DESC, product_id LIMIT 10
), marked AS (
    SELECT p.customer_id, t.pos FROM pairs p LEFT JOIN top t ON t.product_id = p.product_id
)
SELECT customer_id,
       CAST(MAX(CASE WHEN pos = 1 THEN 1 ELSE 0 END) AS INTEGER) AS top_1,
       CAST(MAX(CASE WHEN pos = 2 THEN 1 ELSE 0 END) AS INTEGER) AS top_2,
       CAST(MAX(CASE WHEN pos = 3 THEN 1 ELSE 0 END) AS INTEGER) AS top_3,
       CAST(MAX(CASE WHEN pos = 4 THEN 1 ELSE 0 END) AS INTEGER) AS top_4,
       CAST(MAX(CASE WHEN pos = 5 THEN 1 ELSE 0 END) AS INTEGER) AS top_5,
       CAST(MAX(CASE WHEN pos = 6 THEN 1 ELSE 0 END) AS INTEGER) AS top_6,
       CAST(MAX(CASE WHEN pos = 7 THEN 1 ELSE 0 END) AS INTEGER) AS top_7,
       CAST(MAX(CASE WHEN pos = 8 THEN 1 ELSE 0 END) AS INTEGER) AS top_8,
       CAST(MAX(CASE WHEN pos = 9 THEN 1 ELSE 0 END) AS INTEGER) AS top_9,
       CAST(MAX(CASE WHEN pos = 10 THEN 1 ELSE 0 END) AS INTEGER) AS top_10
FROM marked GROUP BY customer_id
