SELECT line_id, order_id, sku, channel, qty
FROM shipment_lines
WHERE lower(regexp_replace(channel, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'))
    IN ('online', 'retail', 'wholesale')
