WITH entries AS (SELECT user_id, product_id, buyers FROM bought JOIN sales USING (product_id))
SELECT a.product_id, b.product_id AS other_id, count(*) AS shared_buyers,
    count(*) / (a.buyers + b.buyers - count(*)) AS score,
    row_number() OVER (PARTITION BY a.product_id ORDER BY score DESC, other_id)::INT AS rank
FROM entries a JOIN entries b ON a.user_id = b.user_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING score >= 0.1
QUALIFY rank <= 3
