WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY category_id) AS buyers
    FROM (SELECT DISTINCT user_id, category_id FROM bought JOIN shelved USING (product_id))
)
SELECT a.category_id, b.category_id AS other_id, count(*) AS shared_buyers,
    count(*) / (a.buyers + b.buyers - count(*)) AS jaccard,
    count(*) * (SELECT count(DISTINCT user_id) FROM entries) / (a.buyers * b.buyers) AS lift
FROM entries a JOIN entries b ON a.user_id = b.user_id AND a.category_id < b.category_id
GROUP BY a.category_id, b.category_id, a.buyers, b.buyers
