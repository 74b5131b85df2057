-- uses: daily_stock
SELECT sku, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INT) AS n_days, min(stock) AS lowest_stock,
    max(day) = DATE '2025-10-28' AS ongoing
FROM (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY sku ORDER BY day) AS INT) AS spell
    FROM daily_stock
    WHERE stock <= 0
)
GROUP BY sku, spell
