-- uses: lines
SELECT sku, channel, month, CAST(sum(qty) AS DOUBLE) AS qty
FROM lines
WHERE day <= DATE '2025-10-28' AND channel_key IN ('online', 'retail', 'wholesale')
GROUP BY ALL
