-- One row per person or company, accounts merged on the digits of their tax id.
WITH current AS (
    SELECT * FROM store_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), bought AS (
    SELECT customer_id, count(*) AS orders, sum(total) AS revenue FROM current WHERE customer_id IS NOT NULL GROUP BY 1
), accounts AS (
    SELECT id, updated_at, nullif(regexp_replace(tax_id, '[^0-9]', '', 'g'), '') AS tax_id,
           nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email,
           regexp_replace(regexp_replace(legal_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS legal_name
    FROM customers
), grouped AS (
    SELECT *, min(id) OVER (PARTITION BY coalesce(tax_id, 'account ' || id)) AS person_id FROM accounts
)
SELECT person_id, count(*) AS accounts, any_value(tax_id) AS tax_id, any_value(legal_name) FILTER (WHERE id = person_id) AS legal_name,
       first(email ORDER BY updated_at DESC, id) FILTER (WHERE email IS NOT NULL) AS email,
       CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue
FROM grouped LEFT JOIN bought ON customer_id = id GROUP BY person_id
