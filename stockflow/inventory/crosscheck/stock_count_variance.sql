-- uses: counts, channel_movements
WITH chosen AS (
    SELECT * FROM counts
    WHERE sku IS NOT NULL AND qty >= 0
    QUALIFY row_number() OVER (PARTITION BY bin_id, month ORDER BY counted_at DESC, count_id DESC) = 1
),
totals AS (
    SELECT sku, channel_key AS channel, month, max(day) AS counted_on, CAST(sum(qty) AS BIGINT) AS counted
    FROM chosen
    WHERE channel_key IN ('online', 'retail', 'wholesale')
    GROUP BY ALL
)
SELECT *, counted - book AS difference
FROM (
    SELECT t.*, CAST(coalesce(sum(change), 0) AS BIGINT) AS book
    FROM totals t LEFT JOIN channel_movements m ON m.sku = t.sku AND m.channel = t.channel AND m.day <= t.counted_on
    GROUP BY ALL
)
