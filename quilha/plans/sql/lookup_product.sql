-- Lowest id, all ids and their count per product name as stored.
SELECT name, MIN(id) AS first_id, list_sort(list(id)) AS product_ids, COUNT(*) AS names
FROM products WHERE name IS NOT NULL GROUP BY name
