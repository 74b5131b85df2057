-- uses: allowed_lines
SELECT CAST(grouping(category, channel, month) AS INT) AS total_level, category, channel, month,
    CAST(sum(qty) AS BIGINT) AS qty, count(DISTINCT sku) AS n_skus, count(DISTINCT order_id) AS n_orders
FROM allowed_lines LEFT JOIN sku_catalog USING (sku)
GROUP BY CUBE (category, channel, month)
HAVING count(*) > 0
