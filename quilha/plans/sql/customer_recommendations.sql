-- Per customer, the five products not bought yet with the largest summed similarity to those bought.
WITH pairs AS (
    SELECT DISTINCT o.customer_id, p.id AS product_id
    FROM order_items i
    JOIN store_orders o ON o.id = i.order_id
    JOIN product_variants v ON v.id = i.product_variant_id
    JOIN products p ON p.id = v.product_id
    WHERE o.customer_id IS NOT NULL
), buyers AS (
    SELECT product_id, count(*) AS n FROM pairs GROUP BY 1
), scores AS (
    SELECT a.product_id AS bought, b.product_id AS offered, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS score
    FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    JOIN buyers x ON x.product_id = a.product_id JOIN buyers y ON y.product_id = b.product_id
    GROUP BY 1, 2
), fits AS (
    SELECT customer_id, offered AS product_id, sum(score) AS fit
    FROM pairs JOIN scores ON bought = product_id GROUP BY 1, 2
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY round(fit, 9) DESC, product_id) AS INTEGER) AS rank,
       product_id, fit
FROM fits ANTI JOIN pairs USING (customer_id, product_id)
QUALIFY rank <= 5
