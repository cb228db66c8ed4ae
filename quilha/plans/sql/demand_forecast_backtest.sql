-- Moving-average backtest per product over January to March 2026.
WITH lines AS (
    SELECT o.id AS order_id, o.customer_id, o.channel, o.status, o.total AS order_total, o.created_at,
           i.id AS item_id, i.product_variant_id, i.quantity, i.line_total,
           p.id AS product_id, p.name AS product_name, p.category_id
    FROM order_items i
    JOIN store_orders o ON o.id = i.order_id
    JOIN product_variants v ON v.id = i.product_variant_id
    JOIN products p ON p.id = v.product_id
), monthly AS (
    SELECT product_id, CAST(date_trunc('month', created_at) AS DATE) AS month, SUM(quantity) AS units
    FROM lines WHERE product_id IS NOT NULL GROUP BY 1, 2
), firsts AS (
    SELECT product_id, MIN(month) AS first_month FROM monthly WHERE month <= DATE '2026-03-01' GROUP BY 1
), grid AS (
    SELECT product_id, CAST(unnest(generate_series(CAST(first_month AS TIMESTAMP), TIMESTAMP '2026-03-01', INTERVAL 1 MONTH)) AS DATE) AS month
    FROM firsts
), series AS (
    SELECT g.product_id, g.month, CAST(COALESCE(m.units, 0) AS BIGINT) AS actual
    FROM grid g LEFT JOIN monthly m ON m.product_id = g.product_id AND m.month = g.month
), rolling AS (
    SELECT product_id, month, actual,
           CASE WHEN COUNT(actual) OVER w0 = 3 THEN AVG(actual) OVER w0 END AS rolling_mean,
           CASE WHEN COUNT(actual) OVER w1 = 3 THEN AVG(actual) OVER w1 END AS forecast
    FROM series
    WINDOW w0 AS (PARTITION BY product_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
           w1 AS (PARTITION BY product_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
), backtest AS (
    SELECT product_id, month, actual, forecast FROM rolling
    WHERE month IN (DATE '2026-01-01', DATE '2026-02-01', DATE '2026-03-01')
)
SELECT product_id, month, actual, forecast FROM backtest
