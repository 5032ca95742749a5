WITH new AS (
    SELECT user_id, product_id, true AS delivered,
        max(event_count) FILTER (event = 'view') AS view_count,
        max(event_count) FILTER (event = 'addtocart') AS atc_count,
        max(event_count) FILTER (event = 'transaction') AS trans_count
    FROM delivered_events JOIN products USING (product_id) JOIN basket_sizes USING (user_id)
    WHERE event IN ('view', 'addtocart', 'transaction')
    GROUP BY ALL
)
SELECT user_id, product_id,
    coalesce(new.view_count, old.view_count) AS view_count,
    coalesce(new.atc_count, old.atc_count) AS atc_count,
    coalesce(new.trans_count, old.trans_count) AS trans_count,
    if(delivered, if(existed, 'matched', 'inserted'), 'kept') AS status
FROM new FULL JOIN (SELECT *, true AS existed FROM touched) old USING (user_id, product_id)
