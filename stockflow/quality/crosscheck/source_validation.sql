WITH everything AS (
    SELECT 'shipment_lines' AS source, line_id AS id, sku, shipped_at IS NULL AS no_date, qty IS NULL AS no_measure
    FROM shipment_lines
    UNION ALL SELECT 'revenue_postings', posting_id, sku, posted_at IS NULL, amount IS NULL FROM revenue_postings
    UNION ALL SELECT 'goods_receipts', receipt_id, sku, received_on IS NULL, qty IS NULL FROM goods_receipts
    UNION ALL SELECT 'stock_transfers', transfer_id, sku, moved_on IS NULL, qty IS NULL FROM stock_transfers
),
checked AS (
    SELECT *, sku IS NULL AS no_sku, sku IS NOT NULL AND sku NOT IN (SELECT sku FROM sku_catalog) AS unlisted
    FROM (SELECT *, count(*) AS copies FROM everything GROUP BY ALL)
)
SELECT source,
    CAST(coalesce(sum(copies), 0) AS BIGINT) AS n_rows,
    CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS n_repeats,
    count(*) FILTER (no_sku) AS n_null_sku,
    count(*) FILTER (unlisted) AS n_unlisted_sku,
    count(*) FILTER (no_date) AS n_null_date,
    count(*) FILTER (no_measure) AS n_null_measure,
    count(*) FILTER (no_sku OR unlisted OR no_date OR no_measure) AS n_rejected,
    count(*) FILTER (NOT (no_sku OR unlisted OR no_date OR no_measure)) AS n_accepted
FROM (SELECT unnest(['shipment_lines', 'revenue_postings', 'goods_receipts', 'stock_transfers']) AS source)
LEFT JOIN checked USING (source)
GROUP BY source
