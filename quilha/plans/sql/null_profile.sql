-- Null count and share of every orders column, overall and per channel value.
WITH g AS (
    SELECT CASE WHEN GROUPING(channel) = 1 THEN NULL ELSE channel END AS grp,
           COUNT(*) AS n_rows,
           COUNT(*) FILTER (WHERE id IS NULL) AS "n_id",
           COUNT(*) FILTER (WHERE order_number IS NULL) AS "n_order_number",
           COUNT(*) FILTER (WHERE channel IS NULL) AS "n_channel",
           COUNT(*) FILTER (WHERE customer_id IS NULL) AS "n_customer_id",
           COUNT(*) FILTER (WHERE salesperson_id IS NULL) AS "n_salesperson_id",
           COUNT(*) FILTER (WHERE location_id IS NULL) AS "n_location_id",
           COUNT(*) FILTER (WHERE status IS NULL) AS "n_status",
           COUNT(*) FILTER (WHERE subtotal IS NULL) AS "n_subtotal",
           COUNT(*) FILTER (WHERE discount_amount IS NULL) AS "n_discount_amount",
           COUNT(*) FILTER (WHERE total IS NULL) AS "n_total",
           COUNT(*) FILTER (WHERE placed_at IS NULL) AS "n_placed_at",
           COUNT(*) FILTER (WHERE created_at IS NULL) AS "n_created_at",
           COUNT(*) FILTER (WHERE updated_at IS NULL) AS "n_updated_at"
    FROM store_orders
    GROUP BY GROUPING SETS ((channel), ())
), u AS (
    UNPIVOT g ON "n_id", "n_order_number", "n_channel", "n_customer_id", "n_salesperson_id", "n_location_id", "n_status", "n_subtotal", "n_discount_amount", "n_total", "n_placed_at", "n_created_at", "n_updated_at" INTO NAME slot VALUE nulls
)
SELECT grp AS channel, substr(slot, 3) AS column_name, n_rows AS "rows", CAST(nulls AS BIGINT) AS nulls,
       CAST(nulls AS DOUBLE) / n_rows AS null_share
FROM u
