-- uses: transfers
SELECT sku, channel, to_channel, month, CAST(sum(qty) AS DOUBLE) AS qty
FROM transfers
WHERE moved_on <= DATE '2025-10-28' AND channel_key <> to_key
GROUP BY ALL
