WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding
    FROM (SELECT DISTINCT order_id, product_id FROM purchase_lines)
)
SELECT a.product_id, b.product_id AS other_id, count(*) AS pair_orders,
    count(*) / a.holding AS confidence,
    count(*) / a.holding * (SELECT count(DISTINCT order_id) FROM entries) / b.holding AS lift
FROM entries a JOIN entries b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
HAVING count(*) >= 10
