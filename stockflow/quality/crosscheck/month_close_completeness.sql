-- uses: lines, postings, receipts
SELECT source, month, count(*) AS n_rows,
    count(*) FILTER (loaded_on > last_day(month)) AS n_late,
    count(*) FILTER (loaded_on > last_day(month) + 5) AS n_late_5,
    count(*) FILTER (loaded_on > last_day(month) + 30) AS n_late_30,
    count(DISTINCT sku) FILTER (loaded_on > last_day(month)) AS n_late_skus,
    max(loaded_on) AS complete_on
FROM (
    SELECT 'shipment_lines' AS source, sku, month, loaded_on FROM lines
    UNION ALL SELECT 'revenue_postings', sku, month, loaded_on FROM postings
    UNION ALL SELECT 'goods_receipts', sku, month, loaded_on FROM receipts
)
WHERE month IS NOT NULL
GROUP BY ALL
