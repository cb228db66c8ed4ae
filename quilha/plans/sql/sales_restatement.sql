-- Orders and revenue of every sales month as known at each later month end.
WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', created_at) AS DATE) AS sale_month FROM store_orders
), ends AS (
    SELECT CAST(unnest(generate_series(
        (SELECT min(sale_month) FROM months)::TIMESTAMP, (SELECT date_trunc('month', max(updated_at)) FROM store_orders), INTERVAL 1 MONTH
    )) AS DATE) AS known_month
), standing AS (
    SELECT known_month, o.* FROM ends JOIN store_orders o ON o.updated_at < known_month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY known_month, id ORDER BY updated_at DESC) = 1
), counted AS (
    SELECT known_month, CAST(date_trunc('month', created_at) AS DATE) AS sale_month, count(*) AS orders, sum(total) AS revenue
    FROM standing WHERE lower(trim(status)) NOT IN ('cancelled', 'refunded') GROUP BY ALL
)
SELECT sale_month, known_month, coalesce(orders, 0) AS orders, CAST(coalesce(revenue, 0) AS DECIMAL(28, 2)) AS revenue
FROM months JOIN ends ON known_month >= sale_month LEFT JOIN counted USING (sale_month, known_month)
