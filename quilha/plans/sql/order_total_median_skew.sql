-- Exact median of order totals, their mean and the gap between them.
SELECT median_total, avg_total, avg_total - median_total AS gap FROM (
    SELECT quantile_cont(CAST(total AS DOUBLE), 0.5) AS median_total,
           CAST(SUM(total) AS DOUBLE) / COUNT(total) AS avg_total
    FROM store_orders
)
