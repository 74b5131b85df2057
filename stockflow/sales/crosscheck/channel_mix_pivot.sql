-- uses: lines
SELECT sku, month,
    CAST(sum(if(channel_key = 'online', qty, 0)) AS BIGINT) AS online,
    CAST(sum(if(channel_key = 'retail', qty, 0)) AS BIGINT) AS retail,
    CAST(sum(if(channel_key = 'wholesale', qty, 0)) AS BIGINT) AS wholesale,
    CAST(sum(if(channel_key = 'others', qty, 0)) AS BIGINT) AS excluded,
    CAST(sum(if(channel_key IN ('online', 'retail', 'wholesale', 'others'), 0, qty)) AS BIGINT) AS unlisted,
    online + retail + wholesale + excluded + unlisted AS total_qty,
    if(online + retail + wholesale > 0, online / (online + retail + wholesale), NULL) AS online_share
FROM lines
WHERE day <= DATE '2025-10-28' AND sku IS NOT NULL AND qty IS NOT NULL
GROUP BY sku, month
