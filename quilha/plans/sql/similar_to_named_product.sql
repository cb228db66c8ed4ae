-- Top five neighbours of the first product named 'Fita de Vedação Marítima 19mm'.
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
, target AS (
    SELECT MIN(p.id) AS product_id FROM products p WHERE p.name = 'Fita de Vedação Marítima 19mm'
), tb AS (
    SELECT c.product_id, c.buyers FROM counts c JOIN target t ON t.product_id = c.product_id
), shared AS (
    SELECT b.product_id AS other_id, COUNT(*) AS shared
    FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id
    WHERE a.product_id = (SELECT product_id FROM tb)
    GROUP BY 1
), scored AS (
    SELECT c.product_id AS other_id,
           COALESCE(s.shared, 0) / sqrt((SELECT buyers FROM tb) * c.buyers) AS score
    FROM counts c LEFT JOIN shared s ON s.other_id = c.product_id
    WHERE c.product_id <> (SELECT product_id FROM tb) AND EXISTS (SELECT 1 FROM tb)
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY round(score, 12) DESC, other_id) AS rank FROM scored
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.other_id, p.name, r.score
FROM ranked r JOIN products p ON p.id = r.other_id
WHERE r.rank <= 5
