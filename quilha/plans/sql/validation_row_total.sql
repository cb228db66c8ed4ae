-- Row counts of customers, orders, order items and payments and their sum.
SELECT c AS customers, o AS orders, i AS order_items, p AS payments, c + o + i + p AS total FROM (
    SELECT (SELECT COUNT(*) FROM customers) AS c, (SELECT COUNT(*) FROM store_orders) AS o,
           (SELECT COUNT(*) FROM order_items) AS i, (SELECT COUNT(*) FROM payments) AS p
)
