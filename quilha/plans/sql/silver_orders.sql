-- One current row per order with the channel standardised.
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
SELECT * FROM latest
