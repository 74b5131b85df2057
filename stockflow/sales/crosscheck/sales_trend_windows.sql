-- uses: allowed_lines
WITH calendar AS (
    SELECT sku, channel, CAST(unnest(generate_series(min(month), DATE '2025-10-01', INTERVAL 1 MONTH)) AS DATE) AS month
    FROM allowed_lines
    GROUP BY sku, channel
),
series AS (
    SELECT sku, channel, month, CAST(coalesce(sum(qty), 0) AS BIGINT) AS qty
    FROM calendar LEFT JOIN allowed_lines USING (sku, channel, month)
    GROUP BY ALL
)
SELECT s.*,
    max(e.qty) FILTER (e.month = s.month - INTERVAL 1 MONTH) AS prev_month_qty,
    max(e.qty) FILTER (e.month = s.month - INTERVAL 12 MONTH) AS prev_year_qty,
    avg(e.qty) FILTER (e.month >= s.month - INTERVAL 2 MONTH) AS avg_3m,
    CAST(sum(e.qty) FILTER (year(e.month) = year(s.month)) AS BIGINT) AS ytd_qty
FROM series s JOIN series e ON e.sku = s.sku AND e.channel = s.channel AND e.month <= s.month
GROUP BY ALL
