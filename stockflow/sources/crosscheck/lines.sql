-- Each shipment line once, with its cleaned channel and its UTC day and month.
SELECT DISTINCT * EXCLUDE (note),
    lower(regexp_replace(channel, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS channel_key,
    CAST(timezone('UTC', shipped_at) AS DATE) AS day,
    CAST(date_trunc('month', day) AS DATE) AS month,
    CAST(timezone('UTC', loaded_at) AS DATE) AS loaded_on
FROM shipment_lines
