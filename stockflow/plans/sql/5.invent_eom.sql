-- Book stock of each SKU at the end of every month from its first movement through the as-of date.
-- There is no opening stock, and negative stock stays negative.
WITH movements AS (
    SELECT DISTINCT 1 AS direction, receipt_id AS row_id, sku, trunc(received_on, 'month') AS month, qty
    FROM goods_receipts
    WHERE received_on <= :today AND sku IS NOT NULL AND qty IS NOT NULL
    UNION ALL
    SELECT DISTINCT -1, line_id, sku, utc_month(shipped_at), qty
    FROM shipment_lines
    WHERE shipped_at < utc_day_end(:today) AND sku IS NOT NULL AND qty IS NOT NULL
),
monthly AS (
    SELECT sku, month, sum(direction * CAST(qty AS BIGINT)) AS net
    FROM movements
    GROUP BY sku, month
),
balances AS (
    -- The window sees at most one row per month, however many lines a SKU has.
    SELECT
        sku, month,
        sum(net) OVER by_month AS stock,
        coalesce(lead(month) OVER by_month, add_months(:today, 1)) AS next_month
    FROM monthly
    WINDOW by_month AS (PARTITION BY sku ORDER BY month)
)
-- A balance holds until the next month with a movement.
SELECT sku, add_months(month, step) AS month, CAST(stock AS DOUBLE) AS qty
FROM balances
LATERAL VIEW explode(sequence(0, (year(next_month) - year(month)) * 12 + month(next_month) - month(month) - 1)) AS step;
