-- Five products with the most similar name and description, by comparing all pairs.
WITH words AS (
    SELECT id, unnest(list_distinct(regexp_extract_all(lower(concat_ws(' ', name, description)), '[\p{L}\p{M}\p{Nd}]+'))) AS word
    FROM products
), weights AS (
    SELECT word, power(ln((SELECT count(*) FROM products) / count(*)), 2) AS weight FROM words GROUP BY word
), weighed AS (
    SELECT id, word, weight FROM words JOIN weights USING (word)
), sizes AS (
    SELECT id, sum(weight) AS size FROM weighed GROUP BY id
), pairs AS (
    SELECT a.id AS product_id, b.id AS other_id, sum(a.weight) AS common
    FROM weighed a JOIN weighed b ON a.word = b.word AND a.id <> b.id GROUP BY 1, 2
), scores AS (
    SELECT product_id, other_id, common / sqrt(x.size * y.size) AS score
    FROM pairs JOIN sizes x ON x.id = product_id JOIN sizes y ON y.id = other_id WHERE common > 0
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY round(score, 9) DESC, other_id) AS INTEGER) AS rank,
       other_id, score
FROM scores QUALIFY rank <= 5
