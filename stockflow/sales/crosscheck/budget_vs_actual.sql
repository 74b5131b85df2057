-- uses: budget, allowed_lines
SELECT sku, channel, month, budget_qty, CAST(coalesce(sold, 0) AS BIGINT) AS actual_qty,
    if(budget_qty > 0, actual_qty / budget_qty, NULL) AS attainment
FROM (
    SELECT sku, channel_key AS channel, month, arg_max(qty, row_id) AS budget_qty
    FROM budget
    WHERE sku IS NOT NULL AND channel_key IN ('online', 'retail', 'wholesale') AND isfinite(qty)
    GROUP BY ALL
)
FULL JOIN (SELECT sku, channel, month, sum(qty) AS sold FROM allowed_lines GROUP BY ALL) USING (sku, channel, month)
WHERE month BETWEEN DATE '2025-01-01' AND DATE '2025-09-01'
