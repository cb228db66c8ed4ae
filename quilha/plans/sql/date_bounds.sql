-- First and last sale date and row count per channel value as stored.
SELECT channel,
       MIN(CAST(created_at AS DATE)) AS first_date,
       MAX(CAST(created_at AS DATE)) AS last_date,
       COUNT(*) AS orders
FROM store_orders
GROUP BY channel
