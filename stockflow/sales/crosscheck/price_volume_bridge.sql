-- uses: lines, postings
WITH totals AS (
    SELECT sku, channel_key AS channel,
        CAST(sum(if(year(day) = 2024, qty, 0)) AS BIGINT) AS prev_qty,
        CAST(sum(if(year(day) = 2025, qty, 0)) AS BIGINT) AS cur_qty,
        sum(if(year(day) = 2024, amount, 0)) AS prev_revenue,
        sum(if(year(day) = 2025, amount, 0)) AS cur_revenue
    FROM (
        SELECT sku, channel_key, day, qty, 0 AS amount FROM lines
        UNION ALL SELECT sku, channel_key, day, 0, amount FROM postings
    )
    WHERE sku IS NOT NULL AND qty IS NOT NULL AND amount IS NOT NULL
        AND year(day) IN (2024, 2025) AND month(day) <= 9 AND channel_key IN ('online', 'retail', 'wholesale')
    GROUP BY ALL
)
SELECT *,
    if(prev_qty > 0, CAST(prev_revenue AS DOUBLE) / prev_qty, NULL) AS prev_price,
    if(cur_qty > 0, CAST(cur_revenue AS DOUBLE) / cur_qty, NULL) AS cur_price,
    if(prev_qty > 0 AND cur_qty > 0, (cur_qty - prev_qty) * prev_price, NULL) AS volume_effect,
    if(prev_qty > 0 AND cur_qty > 0, CAST(cur_revenue * prev_qty - prev_revenue * cur_qty AS DOUBLE) / prev_qty, NULL)
        AS price_effect
FROM totals
