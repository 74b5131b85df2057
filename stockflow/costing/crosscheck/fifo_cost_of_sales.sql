-- uses: lines, receipts
WITH lots AS (
    SELECT sku, unit_cost, sum(qty) OVER (PARTITION BY sku ORDER BY day, receipt_id) AS upto, upto - qty AS beyond
    FROM receipts
    WHERE day <= DATE '2025-10-28' AND qty > 0
),
months AS (
    SELECT *, sum(qty) OVER (PARTITION BY sku ORDER BY month) AS upto, upto - qty AS beyond
    FROM (
        SELECT sku, month, CAST(sum(qty) AS BIGINT) AS qty FROM lines
        WHERE day <= DATE '2025-10-28' AND qty > 0 AND sku IS NOT NULL
        GROUP BY ALL
    )
),
matched AS (
    SELECT m.sku, month, qty, unit_cost,
        if(unit_cost IS NULL, 0, least(m.upto, l.upto) - greatest(m.beyond, l.beyond)) AS costed
    FROM months m LEFT JOIN lots l ON l.sku = m.sku AND l.beyond < m.upto AND m.beyond < l.upto
)
SELECT sku, month, qty, coalesce(sum(CAST(costed AS BIGINT) * CAST(unit_cost AS DECIMAL(38, 2))), 0) AS cost,
    CAST(qty - sum(costed) AS BIGINT) AS uncosted_qty
FROM matched
GROUP BY sku, month, qty
