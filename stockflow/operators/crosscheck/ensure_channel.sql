SELECT 'goods_receipts' AS source, receipt_id AS record_id, sku, NULL AS channel, received_on AS booked_on, qty
FROM goods_receipts
UNION ALL
SELECT 'stock_transfers', transfer_id, sku, channel, moved_on, qty
FROM stock_transfers
