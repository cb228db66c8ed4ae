-- Approved payments against the total of every current order version.
WITH latest AS (
    SELECT id, status, total FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM store_orders
    ) WHERE rn = 1
), per_order AS (
    SELECT order_id, COUNT(*) AS attempts,
           CAST(SUM(CASE WHEN lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'approved'
                         THEN amount END) AS DECIMAL(28, 2)) AS approved_amount
    FROM payments GROUP BY order_id
)
SELECT l.id AS order_id, l.status, l.total, CAST(COALESCE(p.attempts, 0) AS BIGINT) AS attempts,
       p.approved_amount, CAST(l.total - p.approved_amount AS DECIMAL(28, 2)) AS balance,
       CASE WHEN l.total IS NULL THEN 'no_total'
            WHEN p.approved_amount IS NULL THEN 'unpaid'
            WHEN p.approved_amount = l.total THEN 'paid'
            WHEN p.approved_amount < l.total THEN 'underpaid'
            ELSE 'overpaid' END AS outcome
FROM latest l LEFT JOIN per_order p ON p.order_id = l.id
