-- Cosine of every product pair sharing a buyer.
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
), shared AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS shared
    FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
    GROUP BY 1, 2
), sims AS (
    SELECT s.product_a, s.product_b, s.shared, s.shared / sqrt(ca.buyers * cb.buyers) AS score
    FROM shared s JOIN counts ca ON ca.product_id = s.product_a JOIN counts cb ON cb.product_id = s.product_b
)
SELECT product_a, product_b, shared, score FROM sims
