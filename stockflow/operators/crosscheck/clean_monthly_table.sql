-- uses: budget
SELECT row_number() OVER (ORDER BY sku NULLS LAST, channel NULLS LAST, month NULLS LAST, row_id) - 1 AS row_index,
    row_id, sku, channel, month, qty, CAST(amount AS DOUBLE) AS amount, CAST(0 AS DOUBLE) AS "returns"
FROM budget
WHERE channel_key IN ('online', 'retail', 'wholesale')
