-- uses: daily_stock
SELECT sku, stock, monthly_demand,
    CASE WHEN stock <= 0 THEN 0 WHEN monthly_demand > 0 THEN stock / monthly_demand END AS cover_months,
    last_sold_on, CAST(DATE '2025-10-28' - last_sold_on AS INT) AS idle_days
FROM (
    SELECT sku, arg_max(stock, day) AS stock, max(day) FILTER (sold) AS last_sold_on,
        sum(if(day BETWEEN DATE '2025-07-01' AND DATE '2025-09-30', shipped, 0)) / 3 AS monthly_demand
    FROM daily_stock
    GROUP BY sku
)
