SELECT *, row_number() OVER (
    PARTITION BY user_id ORDER BY peer_count DESC, peer_purchases DESC, product_id
)::INT AS rank
FROM (
    SELECT peers.user_id, product_id, count(*) AS peer_count,
        sum(total_order)::BIGINT AS peer_purchases
    FROM peers JOIN bought ON bought.user_id = peers.other_id
    GROUP BY ALL
)
ANTI JOIN bought USING (user_id, product_id)
QUALIFY rank <= 10
