-- The sales fact table: one row per order line, unknown customers and products as -1.
WITH current AS (
    SELECT * FROM store_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), lines AS (
    SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY id) = 1
)
SELECT i.id AS item_id, i.order_id, CAST(o.created_at AS DATE) AS sale_date, coalesce(c.id, -1) AS customer_key,
       coalesce(p.id, -1) AS product_key, replace(lower(trim(o.channel)), '-', '') AS channel, o.location_id, i.quantity, i.line_total
FROM lines i
LEFT JOIN current o ON o.id = i.order_id
LEFT JOIN (SELECT DISTINCT id FROM customers) c ON c.id = o.customer_id
LEFT JOIN (SELECT id, any_value(product_id) AS product_id FROM product_variants GROUP BY id) v ON v.id = i.product_variant_id
LEFT JOIN (SELECT DISTINCT id FROM products) p ON p.id = v.product_id
