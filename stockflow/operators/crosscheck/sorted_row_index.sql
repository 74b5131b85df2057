SELECT row_number() OVER (ORDER BY sku NULLS LAST, channel NULLS LAST, month NULLS LAST, line_id) - 1 AS row_index, *
FROM (
    SELECT line_id, sku, channel, CAST(date_trunc('month', timezone('UTC', shipped_at)) AS DATE) AS month
    FROM shipment_lines
)
