-- Stock counts with their cleaned channel and UTC day and month.
SELECT *,
    lower(regexp_replace(channel, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS channel_key,
    CAST(timezone('UTC', counted_at) AS DATE) AS day,
    CAST(date_trunc('month', day) AS DATE) AS month
FROM stock_counts
