-- uses: invent_eom, receipts
WITH RECURSIVE months AS (
    SELECT sku, month, CAST(qty AS BIGINT) AS stock, q, v, row_number() OVER (PARTITION BY sku ORDER BY month) AS n
    FROM invent_eom LEFT JOIN (
        SELECT sku, month, CAST(sum(qty) AS DOUBLE) AS q,
            CAST(sum(qty * CAST(unit_cost AS DECIMAL(38, 2))) AS DOUBLE) AS v
        FROM receipts
        WHERE day <= DATE '2025-10-28' AND qty > 0 AND unit_cost IS NOT NULL
        GROUP BY ALL
    ) USING (sku, month)
),
averages AS (
    SELECT sku, month, stock, n, v / q AS avg_cost FROM months WHERE n = 1
    UNION ALL
    SELECT m.sku, m.month, m.stock, m.n,
        CASE
            WHEN q IS NULL THEN avg_cost
            WHEN avg_cost IS NULL THEN v / q
            ELSE (greatest(a.stock, 0) * avg_cost + v) / (greatest(a.stock, 0) + q)
        END
    FROM averages a JOIN months m ON m.sku = a.sku AND m.n = a.n + 1
)
SELECT sku, month, stock, avg_cost, greatest(stock, 0) * avg_cost AS stock_value FROM averages
