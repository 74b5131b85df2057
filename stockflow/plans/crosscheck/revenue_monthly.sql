-- uses: postings
SELECT sku, channel, month, CAST(sum(amount) AS DOUBLE) AS amount
FROM postings
WHERE day <= DATE '2025-10-28' AND channel_key IS DISTINCT FROM 'others'
GROUP BY ALL
