-- uses: counts
SELECT sku, channel, month, count_id, qty
FROM counts
ORDER BY sku NULLS LAST, channel NULLS LAST, month, count_id
