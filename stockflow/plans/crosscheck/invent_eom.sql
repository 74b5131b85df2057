-- uses: daily_stock
SELECT sku, CAST(date_trunc('month', day) AS DATE) AS month, CAST(stock AS DOUBLE) AS qty
FROM daily_stock
WHERE day IN (last_day(day), DATE '2025-10-28')
