-- uses: allowed_lines
WITH RECURSIVE monthly AS (
    SELECT sku, channel, month, CAST(sum(qty) AS DOUBLE) AS qty
    FROM allowed_lines
    WHERE day <= DATE '2025-09-30' AND qty > 0
    GROUP BY ALL
),
fits AS (
    SELECT sku, channel, min(month) AS month, 1 AS n_months, unnest(range(1, 10)) / 10 AS alpha,
        CAST(0 AS DOUBLE) AS sse, arg_min(qty, monthly.month) AS level
    FROM monthly
    GROUP BY sku, channel
    UNION ALL
    SELECT f.sku, f.channel, CAST(f.month + INTERVAL 1 MONTH AS DATE), n_months + 1, alpha,
        sse + (coalesce(qty, 0) - level) * (coalesce(qty, 0) - level), level + alpha * (coalesce(qty, 0) - level)
    FROM fits f LEFT JOIN monthly m ON m.sku = f.sku AND m.channel = f.channel AND m.month = f.month + INTERVAL 1 MONTH
    WHERE f.month < DATE '2025-09-01'
),
best AS (
    SELECT * FROM fits
    WHERE month = DATE '2025-09-01'
    QUALIFY sse - min(sse) OVER (PARTITION BY sku, channel) <= 1e-6
)
SELECT sku, channel, n_months, alpha, sse, level AS forecast
FROM best
QUALIFY alpha = min(alpha) OVER (PARTITION BY sku, channel)
