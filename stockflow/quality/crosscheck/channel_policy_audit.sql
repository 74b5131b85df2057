WITH spellings AS (
    SELECT 'shipment_lines' AS source, channel FROM shipment_lines
    UNION ALL SELECT 'revenue_postings', channel FROM revenue_postings
    UNION ALL SELECT 'stock_transfers', channel FROM stock_transfers
    UNION ALL SELECT 'stock_counts', channel FROM stock_counts
    UNION ALL SELECT 'budget_rows', channel FROM budget_rows
)
SELECT source, channel,
    lower(regexp_replace(channel, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS channel_key,
    CASE
        WHEN channel_key IN ('online', 'retail', 'wholesale') THEN 'allowed'
        WHEN channel_key = 'others' THEN 'excluded'
        WHEN channel_key IS NULL THEN 'missing'
        ELSE 'unlisted'
    END AS verdict,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY source) AS row_share
FROM spellings
GROUP BY source, channel
