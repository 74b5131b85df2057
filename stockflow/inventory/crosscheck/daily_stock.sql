-- Each SKU's net units shipped and closing stock on every calendar day from its first movement to the report date.
-- uses: lines, receipts
WITH movements AS (
    SELECT sku, day, sum(received) AS received, sum(shipped) AS shipped, bool_or(shipped > 0) AS sold
    FROM (SELECT sku, day, qty AS received, 0 AS shipped FROM receipts UNION ALL SELECT sku, day, 0, qty FROM lines)
    WHERE sku IS NOT NULL AND received IS NOT NULL AND shipped IS NOT NULL AND day <= DATE '2025-10-28'
    GROUP BY sku, day
),
calendar AS (
    SELECT sku, CAST(unnest(generate_series(min(day), DATE '2025-10-28', INTERVAL 1 DAY)) AS DATE) AS day
    FROM movements
    GROUP BY sku
)
SELECT sku, day, sold, CAST(coalesce(m.shipped, 0) AS BIGINT) AS shipped,
    CAST(sum(m.received - m.shipped) OVER (PARTITION BY sku ORDER BY day) AS BIGINT) AS stock
FROM calendar LEFT JOIN movements m USING (sku, day)
