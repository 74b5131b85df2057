-- uses: postings
WITH placed AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY channel, month ORDER BY revenue DESC, sku) AS INT) AS place,
        CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY channel, month) AS DOUBLE) AS share
    FROM (
        SELECT channel_key AS channel, month, sku, sum(amount) AS revenue
        FROM postings
        WHERE day <= DATE '2025-10-28' AND channel_key IN ('online', 'retail', 'wholesale') AND sku IS NOT NULL
        GROUP BY ALL
    )
    WHERE revenue > 0
)
SELECT p.channel, p.month, p.place, p.sku, p.revenue, p.share, e.place AS prev_place
FROM placed p LEFT JOIN placed e ON e.channel = p.channel AND e.sku = p.sku AND e.month = p.month - INTERVAL 1 MONTH
WHERE p.place <= 10
