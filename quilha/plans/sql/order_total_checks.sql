-- Totals against subtotal minus discount and against line totals, per current order.
WITH latest AS (
    SELECT id, order_number,
           replace(lower(trim(channel, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-', '') AS channel,
           customer_id, salesperson_id, location_id, status, subtotal, discount_amount, total,
           placed_at, created_at, updated_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM store_orders
    ) WHERE rn = 1
), items AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM order_items
    ) WHERE rn = 1
)
, per_order AS (
    SELECT order_id, COUNT(*) AS n, CAST(SUM(line_total) AS DECIMAL(28, 2)) AS items_total
    FROM items GROUP BY order_id
)
SELECT l.id, l.subtotal, l.discount_amount, l.total,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS items, p.items_total,
       l.total = l.subtotal - l.discount_amount AS total_ok,
       l.subtotal = p.items_total AS items_ok
FROM latest l LEFT JOIN per_order p ON p.order_id = l.id
