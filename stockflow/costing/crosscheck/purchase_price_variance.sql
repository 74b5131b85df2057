-- uses: receipts
SELECT *, paid_value - standard_value AS variance,
    if(standard_value > 0, CAST(paid_value - standard_value AS DOUBLE) / standard_value, NULL) AS variance_rate
FROM (
    SELECT supplier_id, month, count(DISTINCT sku) AS n_skus, CAST(sum(r.qty) AS BIGINT) AS qty,
        sum(r.qty * CAST(unit_cost AS DECIMAL(38, 2))) AS paid_value,
        sum(r.qty * CAST(standard_cost AS DECIMAL(38, 2))) AS standard_value
    FROM receipts r JOIN sku_catalog USING (sku)
    WHERE day <= DATE '2025-10-28' AND r.qty IS NOT NULL AND unit_cost IS NOT NULL AND standard_cost IS NOT NULL
    GROUP BY ALL
)
