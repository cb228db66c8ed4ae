-- Revenue, frequency, unrounded ticket and category diversity per customer with lines.
WITH lines AS (
    SELECT o.id AS order_id, o.customer_id, o.channel, o.status, o.total AS order_total, o.created_at,
           i.id AS item_id, i.product_variant_id, i.quantity, i.line_total,
           p.id AS product_id, p.name AS product_name, p.category_id
    FROM order_items i
    JOIN store_orders o ON o.id = i.order_id
    JOIN product_variants v ON v.id = i.product_variant_id
    JOIN products p ON p.id = v.product_id
), rf AS (
    SELECT customer_id, CAST(SUM(total) AS DECIMAL(28, 2)) AS revenue, COUNT(*) AS frequency
    FROM store_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
), cd AS (
    SELECT customer_id, COUNT(DISTINCT category_id) AS categories
    FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id
), metrics AS (
    SELECT rf.customer_id, rf.revenue, rf.frequency,
           CAST(rf.revenue AS DOUBLE) / rf.frequency AS avg_ticket, cd.categories
    FROM rf JOIN cd ON rf.customer_id = cd.customer_id
)
SELECT * FROM metrics
