WITH RECURSIVE reached AS (
    SELECT user_id AS start_id, user_id FROM basket_sizes
    UNION
    SELECT start_id, other_id FROM reached JOIN basket_scores USING (user_id) WHERE score >= 0.25
)
SELECT user_id, min(start_id) AS component_id, count(*) AS component_size
FROM reached
GROUP BY ALL
