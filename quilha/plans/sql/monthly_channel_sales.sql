-- Orders and revenue per month and standardised channel over current order versions.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM store_orders
    ) WHERE rn = 1
), marked AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
           replace(lower(trim(channel, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '-', '') AS channel,
           total,
           coalesce(lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('cancelled', 'refunded'), false) AS void
    FROM latest
)
SELECT month, channel, COUNT(*) AS orders, CAST(SUM(total) AS DECIMAL(28, 2)) AS revenue,
       COUNT(*) FILTER (WHERE void) AS void_orders,
       CAST(SUM(CASE WHEN NOT void THEN total END) AS DECIMAL(28, 2)) AS net_revenue
FROM marked GROUP BY month, channel
