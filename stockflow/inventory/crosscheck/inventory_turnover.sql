-- uses: daily_stock
SELECT *, shipped / nullif(avg_stock, 0) AS turnover
FROM (
    SELECT sku, CAST(date_trunc('quarter', day) AS DATE) AS quarter, CAST(count(*) AS INT) AS n_days,
        avg(greatest(stock, 0)) AS avg_stock, CAST(sum(shipped) AS BIGINT) AS shipped
    FROM daily_stock
    GROUP BY ALL
)
