-- Accounts grouped by the digits of their tax id; the lowest id names the person.
WITH k AS (
    SELECT id, regexp_replace(tax_id, '[^0-9]', '', 'g') AS key FROM customers
), g AS (
    SELECT key, MIN(id) AS person, COUNT(*) AS n FROM k WHERE key IS NOT NULL AND key <> '' GROUP BY key
)
SELECT k.id AS customer_id, COALESCE(g.person, k.id) AS person_id, CAST(COALESCE(g.n, 1) AS BIGINT) AS accounts
FROM k LEFT JOIN g ON k.key = g.key
