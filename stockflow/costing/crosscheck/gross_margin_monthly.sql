-- uses: allowed_lines, receipts
WITH prices AS (
    SELECT sku, day, unit_cost FROM receipts
    WHERE qty > 0 AND unit_cost IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, day ORDER BY receipt_id DESC) = 1
),
costed AS (
    SELECT category, channel, month, qty, CAST(unit_price AS DECIMAL(38, 2)) AS price,
        CAST(coalesce(p.unit_cost, standard_cost) AS DECIMAL(38, 2)) AS each_cost
    FROM allowed_lines l
    ASOF LEFT JOIN prices p ON p.sku = l.sku AND l.day >= p.day
    LEFT JOIN sku_catalog c ON c.sku = l.sku
    WHERE unit_price IS NOT NULL
)
SELECT category, channel, month, sum(qty * price) AS sales_value, sum(qty * coalesce(each_cost, 0)) AS cost,
    sum(qty * (price - coalesce(each_cost, 0))) AS margin, count(*) FILTER (each_cost IS NULL) AS n_uncosted
FROM costed
GROUP BY ALL
