-- uses: allowed_lines
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS own_orders, count(DISTINCT order_id) OVER () AS all_orders
    FROM (SELECT DISTINCT order_id, sku FROM allowed_lines WHERE qty > 0 AND order_id IS NOT NULL)
)
SELECT a.sku, b.sku AS other_sku, count(*) AS n_orders, n_orders / a.all_orders AS support,
    n_orders / a.own_orders AS confidence, confidence / (b.own_orders / a.all_orders) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku <> b.sku
GROUP BY a.sku, b.sku, a.own_orders, b.own_orders, a.all_orders
HAVING count(*) >= 3
