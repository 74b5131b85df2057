-- uses: allowed_lines
WITH sales AS (SELECT * FROM allowed_lines WHERE day <= DATE '2025-09-30'),
calendar AS (
    SELECT sku, channel, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM sales
    GROUP BY sku, channel
),
series AS (
    SELECT sku, channel, month, CAST(coalesce(sum(qty), 0) AS BIGINT) AS qty
    FROM calendar LEFT JOIN sales USING (sku, channel, month)
    GROUP BY ALL
),
centres AS (SELECT sku, channel, median(qty) AS median_qty FROM series GROUP BY ALL HAVING count(*) >= 12),
spreads AS (
    SELECT sku, channel, median_qty, median(abs(qty - median_qty)) AS mad
    FROM series JOIN centres USING (sku, channel)
    GROUP BY ALL
)
SELECT * FROM series JOIN spreads USING (sku, channel) WHERE abs(qty - median_qty) > 5 * greatest(mad, 1)
