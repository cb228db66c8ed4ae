-- Monthly units and three-month moving-average backtest per top-level category.
WITH RECURSIVE walk(category_id, root_id, steps) AS (
    SELECT id, id, 0 FROM categories
    UNION ALL
    SELECT category_id, p.id, steps + 1 FROM walk JOIN categories c ON c.id = root_id JOIN categories p ON p.id = c.parent_category_id
    WHERE steps < (SELECT count(*) FROM categories)
), tree AS (
    SELECT category_id, root_id FROM walk JOIN categories c ON c.id = root_id
    WHERE c.parent_category_id IS NULL OR c.parent_category_id NOT IN (SELECT id FROM categories)
), monthly AS (
    SELECT root_id, CAST(date_trunc('month', o.created_at) AS DATE) AS month, sum(i.quantity) AS units
    FROM order_items i JOIN store_orders o ON o.id = i.order_id JOIN product_variants v ON v.id = i.product_variant_id
    JOIN products p ON p.id = v.product_id JOIN tree USING (category_id)
    GROUP BY 1, 2 HAVING month <= DATE '2026-03-01'
), months AS (
    SELECT root_id, CAST(unnest(generate_series(CAST(min(month) AS TIMESTAMP), TIMESTAMP '2026-03-01', INTERVAL 1 MONTH)) AS DATE) AS month
    FROM monthly GROUP BY 1
), series AS (
    SELECT root_id, month, CAST(coalesce(units, 0) AS BIGINT) AS units FROM months LEFT JOIN monthly USING (root_id, month)
), forecasts AS (
    SELECT *, CASE WHEN count(*) OVER w = 3 THEN avg(units) OVER w END AS forecast FROM series
    WINDOW w AS (PARTITION BY root_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
), tested AS (
    SELECT root_id, avg(abs(units - forecast)) AS mae, CAST(round_even(coalesce(sum(forecast), 0), 0) AS BIGINT) AS forecast_total
    FROM forecasts WHERE month >= DATE '2026-01-01' GROUP BY 1
)
SELECT f.root_id, c.name AS root_name, month, units, forecast, mae, coalesce(forecast_total, 0) AS forecast_total
FROM forecasts f JOIN categories c ON c.id = f.root_id LEFT JOIN tested t ON t.root_id = f.root_id
