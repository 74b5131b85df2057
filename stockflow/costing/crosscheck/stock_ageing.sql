-- uses: daily_stock, receipts
WITH stocked AS (SELECT sku, stock FROM daily_stock WHERE day = DATE '2025-10-28' AND stock > 0),
lots AS (
    SELECT sku, unit_cost, DATE '2025-10-28' - day AS age,
        least(qty, stock + qty - sum(qty) OVER (PARTITION BY sku ORDER BY day DESC, receipt_id DESC)) AS units
    FROM receipts JOIN stocked USING (sku)
    WHERE day <= DATE '2025-10-28' AND qty > 0
),
assigned AS (
    SELECT sku, unit_cost, units,
        CASE WHEN age <= 90 THEN '0-90' WHEN age <= 180 THEN '91-180' WHEN age <= 365 THEN '181-365' ELSE '366+' END
            AS age_band
    FROM lots
    UNION ALL
    SELECT sku, NULL, stock - coalesce(sum(units) FILTER (units > 0), 0), 'unknown'
    FROM stocked LEFT JOIN lots USING (sku)
    GROUP BY sku, stock
)
SELECT sku, age_band, CAST(sum(units) AS BIGINT) AS qty,
    coalesce(sum(CAST(units AS BIGINT) * CAST(unit_cost AS DECIMAL(38, 2))), 0) AS stock_value,
    CAST(sum(if(unit_cost IS NULL, units, 0)) AS BIGINT) AS uncosted_qty
FROM assigned
WHERE units > 0
GROUP BY ALL
