-- Ten products with the most units in each calendar month.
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
), lines AS (
    SELECT l.created_at, i.quantity, i.line_total, v.cost_price, p.id AS product_id
    FROM items i
    JOIN latest l ON l.id = i.order_id
    JOIN product_variants v ON v.id = i.product_variant_id
    JOIN products p ON p.id = v.product_id
)
, monthly AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, product_id,
           CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(line_total) AS DECIMAL(28, 2)) AS revenue
    FROM lines GROUP BY 1, 2
)
SELECT month, CAST(rank AS INTEGER) AS rank, product_id, units, revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY units DESC, product_id) AS rank FROM monthly
) WHERE rank <= 10
