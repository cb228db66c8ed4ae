-- One-row profile of the raw orders export.
SELECT COUNT(*) AS "rows", MIN(created_at) AS first_at, MAX(created_at) AS last_at,
       MIN(total) AS min_total, MAX(total) AS max_total,
       CAST(SUM(total) AS DOUBLE) / COUNT(total) AS avg_total
FROM store_orders
