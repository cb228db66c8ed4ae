-- Store sales total and order count per date with store orders.
SELECT CAST(created_at AS DATE) AS sale_date,
       CAST(SUM(total) AS DECIMAL(28, 2)) AS sales,
       COUNT(*) AS orders
FROM store_orders
WHERE channel = 'pos'
GROUP BY 1
