-- Exact number of distinct categories per customer over sales lines.
WITH lines AS (
    SELECT o.id AS order_id, o.customer_id, o.channel, o.status, o.total AS order_total, o.created_at,
           i.id AS item_id, i.product_variant_id, i.quantity, i.line_total,
           p.id AS product_id, p.name AS product_name, p.category_id
    FROM order_items i
    JOIN store_orders o ON o.id = i.order_id
    JOIN product_variants v ON v.id = i.product_variant_id
    JOIN products p ON p.id = v.product_id
)
SELECT customer_id, COUNT(DISTINCT category_id) AS categories FROM lines GROUP BY customer_id
