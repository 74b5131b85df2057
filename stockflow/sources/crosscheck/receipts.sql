-- Each goods receipt once, with its day and month.
SELECT DISTINCT *,
    received_on AS day,
    CAST(date_trunc('month', received_on) AS DATE) AS month,
    CAST(timezone('UTC', loaded_at) AS DATE) AS loaded_on
FROM goods_receipts
