-- Every bookable movement with the cleaned channel it touches; a transfer between two channels touches both.
-- uses: lines, receipts, transfers
SELECT *, CAST(qty AS BIGINT) * if(flow IN ('received', 'moved_in'), 1, -1) AS change
FROM (
    SELECT sku, 'online' AS channel, day, month, 'received' AS flow, qty FROM receipts
    UNION ALL SELECT sku, channel_key, day, month, 'shipped', qty FROM lines
    UNION ALL
    SELECT sku, channel_key, moved_on, month, 'moved_out', qty FROM transfers WHERE channel_key IS DISTINCT FROM to_key
    UNION ALL
    SELECT sku, to_key, moved_on, month, 'moved_in', qty FROM transfers WHERE channel_key IS DISTINCT FROM to_key
)
WHERE sku IS NOT NULL AND day IS NOT NULL AND qty IS NOT NULL
