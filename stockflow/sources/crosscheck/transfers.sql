-- Transfers with both channels cleaned.
SELECT *,
    lower(regexp_replace(channel, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS channel_key,
    lower(regexp_replace(to_channel, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS to_key,
    CAST(date_trunc('month', moved_on) AS DATE) AS month
FROM stock_transfers
