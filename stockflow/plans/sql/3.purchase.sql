-- Net units received per SKU and month, through the as-of date.
WITH receipts AS (
    SELECT DISTINCT receipt_id, sku, trunc(received_on, 'month') AS month, qty
    FROM goods_receipts
    WHERE received_on <= :today
)
SELECT sku, month, CAST(sum(qty) AS DOUBLE) AS qty
FROM receipts
GROUP BY sku, month;
