WITH entries AS (
    SELECT user_id, product_id, count(*) OVER (PARTITION BY product_id) AS size FROM touched
)
SELECT a.product_id, b.product_id AS other_id, count(*) / sqrt(a.size * b.size) AS cosine
FROM entries a JOIN entries b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING 100 * count(*) * count(*) >= 9 * a.size * b.size
