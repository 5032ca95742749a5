SELECT *, row_number() OVER (
    PARTITION BY user_id ORDER BY atc_count DESC, view_count DESC, product_id
)::INT AS rank
FROM (
    SELECT user_id, product_id,
        coalesce(view_count, 0) AS view_count, coalesce(atc_count, 0) AS atc_count
    FROM touched ANTI JOIN bought USING (user_id, product_id)
    WHERE trans_count IS NULL
)
QUALIFY rank <= 10
