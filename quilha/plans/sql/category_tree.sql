-- Root, depth and path of every category, null on parent cycles.
WITH RECURSIVE walk(category_id, current_id, depth, names) AS (
    SELECT id, id, 0, [name] FROM categories
    UNION ALL
    SELECT w.category_id, c.parent_category_id, w.depth + 1, list_prepend(p.name, w.names)
    FROM walk w
    JOIN categories c ON c.id = w.current_id
    JOIN categories p ON p.id = c.parent_category_id
    WHERE w.depth < (SELECT COUNT(*) FROM categories)
), tops AS (
    SELECT w.category_id, w.current_id AS root_id, w.depth, list_aggregate(w.names, 'string_agg', ' > ') AS path
    FROM walk w JOIN categories c ON c.id = w.current_id
    WHERE c.parent_category_id IS NULL OR c.parent_category_id NOT IN (SELECT id FROM categories)
), tree AS (
    SELECT c.id AS category_id, t.root_id, CAST(t.depth AS INTEGER) AS depth, t.path
    FROM categories c LEFT JOIN tops t ON t.category_id = c.id
)
SELECT * FROM tree
