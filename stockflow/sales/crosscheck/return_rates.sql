-- uses: allowed_lines
WITH sales AS (
    SELECT order_id, sku, channel, min(month) AS month, min(day) AS sold_on, sum(qty) AS sold
    FROM allowed_lines
    WHERE qty > 0 AND order_id IS NOT NULL
    GROUP BY order_id, sku, channel
),
taken_back AS (
    SELECT order_id, sku, channel, min(day) AS returned_on, -sum(qty) AS returned
    FROM allowed_lines
    WHERE qty < 0 AND order_id IS NOT NULL
    GROUP BY ALL
),
entries AS (
    SELECT sku, channel, month, sold, least(coalesce(returned, 0), sold) AS returned, returned_on - sold_on AS days
    FROM sales LEFT JOIN taken_back USING (order_id, sku, channel)
    UNION ALL BY NAME
    SELECT sku, channel, CAST(date_trunc('month', returned_on) AS DATE) AS month,
        returned - coalesce(sold, 0) AS lost_back
    FROM taken_back LEFT JOIN sales USING (order_id, sku, channel)
    WHERE returned > coalesce(sold, 0)
    UNION ALL BY NAME
    SELECT sku, channel, month, greatest(qty, 0) AS lost_sold, greatest(-CAST(qty AS BIGINT), 0) AS lost_back
    FROM allowed_lines
    WHERE order_id IS NULL AND qty <> 0
)
SELECT sku, channel, month, CAST(coalesce(sum(sold), 0) AS BIGINT) AS sold_qty,
    CAST(coalesce(sum(returned), 0) AS BIGINT) AS returned_qty, returned_qty / nullif(sold_qty, 0) AS return_rate,
    avg(days) AS days_to_return, CAST(coalesce(sum(lost_sold), 0) AS BIGINT) AS untraced_sold_qty,
    CAST(coalesce(sum(lost_back), 0) AS BIGINT) AS untraced_returned_qty
FROM entries
GROUP BY sku, channel, month
