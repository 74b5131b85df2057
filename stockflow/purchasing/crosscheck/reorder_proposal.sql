-- uses: daily_stock, plan_state
WITH days AS (
    SELECT sku, lead_days, greatest(pack_size, 1) AS pack, DATE '2025-10-28' - CAST(unnest(range(90)) AS INT) AS day
    FROM sku_catalog
    WHERE lead_days > 0
),
points AS (
    SELECT sku, pack, coalesce(max(stock) FILTER (day = DATE '2025-10-28'), 0) AS stock,
        greatest(avg(coalesce(shipped, 0)), 0) * lead_days + 1.65 * stddev_samp(coalesce(shipped, 0)) * sqrt(lead_days)
            AS reorder_point
    FROM days LEFT JOIN daily_stock USING (sku, day)
    GROUP BY sku, pack, lead_days
)
SELECT sku, stock, CAST(coalesce(due, 0) AS BIGINT) AS on_order, reorder_point,
    CAST(greatest(ceil(round((reorder_point - stock - on_order) / pack, 9)), 0) AS BIGINT) * pack AS order_qty
FROM points
LEFT JOIN (
    SELECT sku, sum(qty) AS due FROM plan_state WHERE status = 'open' AND due_on > DATE '2025-10-28' GROUP BY ALL
) USING (sku)
