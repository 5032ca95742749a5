WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT user_id, product_id FROM bought UNION SELECT * FROM next_bought)
),
new AS (
    SELECT a.user_id, b.user_id AS other_id, count(*) / (a.size + b.size - count(*)) AS score
    FROM entries a JOIN entries b ON a.product_id = b.product_id AND a.user_id <> b.user_id
    GROUP BY a.user_id, b.user_id, a.size, b.size
    HAVING score >= 0.1
    QUALIFY row_number() OVER (PARTITION BY a.user_id ORDER BY score DESC, other_id) <= 3
)
SELECT user_id, other_id,
    if(old.score IS NULL, 'added', if(new.score IS NULL, 'removed', 'rescored')) AS change,
    old.score AS old_score, new.score AS new_score
FROM peers old FULL JOIN new USING (user_id, other_id)
WHERE old.score IS DISTINCT FROM new.score
