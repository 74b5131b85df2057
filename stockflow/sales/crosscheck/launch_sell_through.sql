-- uses: lines, receipts
WITH ages AS (
    SELECT sku, CAST(date_trunc('month', launched_on) AS DATE) AS launch_month, CAST(unnest(range(12)) AS INT) AS age
    FROM sku_catalog
    WHERE launched_on BETWEEN DATE '2023-01-01' AND DATE '2025-09-30'
),
movements AS (
    SELECT sku, month, qty AS came, 0 AS went FROM receipts UNION ALL SELECT sku, month, 0, qty FROM lines
)
SELECT launch_month, age, count(DISTINCT a.sku) AS n_skus,
    CAST(coalesce(sum(came), 0) AS BIGINT) AS received, CAST(coalesce(sum(went), 0) AS BIGINT) AS shipped,
    if(received > 0, shipped / received, NULL) AS sell_through
FROM ages a LEFT JOIN movements m ON m.sku = a.sku AND m.month <= launch_month + to_months(age)
WHERE launch_month + to_months(age) <= DATE '2025-09-01'
GROUP BY launch_month, age
