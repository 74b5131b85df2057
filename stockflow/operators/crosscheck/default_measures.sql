SELECT receipt_id, po_line_id, sku, received_on, CAST(qty AS DOUBLE) AS qty, CAST(unit_cost AS DOUBLE) AS unit_cost,
    CAST(0 AS DOUBLE) AS "returns", CAST(0 AS DOUBLE) AS amount
FROM goods_receipts
