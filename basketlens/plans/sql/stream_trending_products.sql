WITH weekly AS (
    SELECT date_trunc('week', ts)::DATE AS week_start, category_id, product_id,
        count(DISTINCT user_id) AS visitors
    FROM traceable_events JOIN shelved USING (product_id)
    WHERE event IN ('view', 'addtocart', 'transaction')
    GROUP BY ALL
)
SELECT this.*, coalesce(earlier.visitors, 0) AS previous_visitors,
    row_number() OVER (
        PARTITION BY this.week_start, this.category_id ORDER BY this.visitors DESC, this.product_id
    )::INT AS rank
FROM weekly this
LEFT JOIN weekly earlier
    ON earlier.product_id = this.product_id AND earlier.week_start = this.week_start - 7
QUALIFY rank <= 10
