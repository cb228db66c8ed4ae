-- Backtest of the first product named 'Fita de Vedação Marítima 19mm', with error and total.
WITH target AS (
    SELECT MIN(id) AS product_id FROM products WHERE name = 'Fita de Vedação Marítima 19mm'
), lines AS (
    SELECT o.created_at, i.quantity, v.product_id
    FROM order_items i
    JOIN product_variants v ON v.id = i.product_variant_id
    JOIN target t ON t.product_id = v.product_id
    JOIN store_orders o ON o.id = i.order_id
), monthly AS (
    SELECT product_id, CAST(date_trunc('month', created_at) AS DATE) AS month, SUM(quantity) AS units
    FROM lines GROUP BY 1, 2
), firsts AS (
    SELECT product_id, MIN(month) AS first_month FROM monthly WHERE month <= DATE '2026-03-01' GROUP BY 1
), grid AS (
    SELECT product_id, CAST(unnest(generate_series(CAST(first_month AS TIMESTAMP), TIMESTAMP '2026-03-01', INTERVAL 1 MONTH)) AS DATE) AS month
    FROM firsts
), series AS (
    SELECT g.product_id, g.month, CAST(COALESCE(m.units, 0) AS BIGINT) AS actual
    FROM grid g LEFT JOIN monthly m ON m.product_id = g.product_id AND m.month = g.month
), backtest AS (
    SELECT * FROM (
        SELECT month, actual,
               CASE WHEN COUNT(actual) OVER w1 = 3 THEN AVG(actual) OVER w1 END AS forecast
        FROM series
        WINDOW w1 AS (PARTITION BY product_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
    ) WHERE month IN (DATE '2026-01-01', DATE '2026-02-01', DATE '2026-03-01')
)
SELECT month, actual, forecast,
       (SELECT AVG(abs(actual - forecast)) FROM backtest) AS mae,
       (SELECT CAST(round_even(COALESCE(SUM(forecast), 0), 0) AS BIGINT) FROM backtest) AS forecast_total
FROM backtest
