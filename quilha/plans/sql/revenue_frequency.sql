-- Revenue and order-row count per customer, on the orders table alone.
SELECT customer_id, CAST(SUM(total) AS DECIMAL(28, 2)) AS revenue, COUNT(*) AS frequency
FROM store_orders
GROUP BY customer_id
