WITH RECURSIVE voters AS (
    SELECT DISTINCT * FROM (
        SELECT user_id, other_id FROM peers
        UNION ALL SELECT other_id, user_id FROM peers
        UNION ALL SELECT user_id, user_id FROM basket_sizes
    )
),
labels AS (
    SELECT user_id, user_id AS community_id, 0 AS step FROM basket_sizes
    UNION ALL
    SELECT voters.user_id, community_id, step + 1
    FROM voters JOIN labels ON labels.user_id = voters.other_id
    WHERE step < 10
    GROUP BY voters.user_id, community_id, step
    QUALIFY row_number() OVER (PARTITION BY voters.user_id ORDER BY count(*) DESC, community_id) = 1
)
SELECT user_id, community_id, count(*) OVER (PARTITION BY community_id) AS community_size
FROM labels
WHERE step = 10
