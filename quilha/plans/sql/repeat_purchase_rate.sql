-- Share of customers with a second order within 90 days of their first, per month of the first.
WITH current AS (
    SELECT * FROM store_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), placed AS (
    SELECT created_at AS first, lead(created_at) OVER w AS second, row_number() OVER w AS place
    FROM current WHERE customer_id IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY created_at)
), firsts AS (
    SELECT CAST(date_trunc('month', first) AS DATE) AS month, coalesce(second <= first + INTERVAL 90 DAY, false) AS repeats
    FROM placed WHERE place = 1
)
SELECT month, count(*) AS customers, count(*) FILTER (WHERE repeats) AS repeaters, count(*) FILTER (WHERE repeats) / count(*) AS rate
FROM firsts GROUP BY month
