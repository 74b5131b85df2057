-- uses: allowed_lines
WITH points AS (
    SELECT sku, month, sum(qty) AS units,
        CAST(sum(qty * CAST(unit_price AS DECIMAL(38, 2))) AS DOUBLE) / sum(qty) AS price
    FROM allowed_lines
    WHERE day <= DATE '2025-09-30' AND qty > 0 AND unit_price > 0 AND channel = 'online'
    GROUP BY ALL
),
centred AS (
    SELECT sku, ln(price) - avg(ln(price)) OVER one_sku AS x, ln(units) - avg(ln(units)) OVER one_sku AS y
    FROM points
    WINDOW one_sku AS (PARTITION BY sku)
    QUALIFY round(max(price) OVER one_sku - min(price) OVER one_sku, 10) > 0.001
)
SELECT category, count(DISTINCT sku) AS n_skus, count(*) AS n_points, sum(x * y) / sum(x * x) AS elasticity
FROM centred LEFT JOIN sku_catalog USING (sku)
GROUP BY category
