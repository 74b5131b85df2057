-- uses: postings
WITH counted AS (
    SELECT * FROM postings
    WHERE day BETWEEN DATE '2024-10-01' AND DATE '2025-09-30' AND channel_key IS DISTINCT FROM 'others'
),
calendar AS (
    SELECT sku, CAST(unnest(generate_series(DATE '2024-10-01', DATE '2025-09-01', INTERVAL 1 MONTH)) AS DATE) AS month
    FROM (SELECT sku FROM counted WHERE sku IS NOT NULL GROUP BY sku HAVING sum(amount) > 0)
),
skus AS (
    SELECT sku, sum(amount) AS revenue, stddev_pop(amount) / avg(amount) AS variation
    FROM (
        SELECT sku, month, coalesce(sum(amount), 0) AS amount
        FROM calendar LEFT JOIN counted USING (sku, month)
        GROUP BY ALL
    )
    GROUP BY sku
)
SELECT sku, revenue,
    CAST(sum(revenue) OVER (ORDER BY revenue DESC, sku) - revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE)
        AS share_before,
    CASE WHEN round(share_before, 12) < 0.8 THEN 'A' WHEN round(share_before, 12) < 0.95 THEN 'B' ELSE 'C' END AS abc,
    variation,
    CASE WHEN round(variation, 6) < 0.5 THEN 'X' WHEN round(variation, 6) < 1 THEN 'Y' ELSE 'Z' END AS xyz
FROM skus
