-- uses: lines, receipts
WITH policies(policy, denied, allowed) AS (
    VALUES ('default', ['others'], ['online', 'retail', 'wholesale']),
        ('extended', ['others', 'staff', 'outlet'], ['online', 'retail', 'wholesale', 'marketplace'])
),
cases AS (
    SELECT *, unnest(['shipment_lines', 'goods_receipts']) AS source
    FROM (SELECT *, unnest(['deny', 'allow', 'ensure_then_allow']) AS mode FROM policies)
),
judged AS (
    SELECT source, policy, mode, id, qty,
        CASE
            WHEN source = 'goods_receipts' THEN mode <> 'ensure_then_allow'
            WHEN mode = 'deny' THEN channel_key IS NULL OR NOT list_contains(denied, channel_key)
            ELSE channel_key IS NOT NULL AND list_contains(allowed, channel_key)
        END AS kept
    FROM cases LEFT JOIN (
        SELECT 'shipment_lines' AS source, line_id AS id, channel_key, qty FROM lines
        UNION ALL SELECT 'goods_receipts', receipt_id, NULL, qty FROM receipts
    ) USING (source)
)
SELECT source, policy, mode, count(id) FILTER (kept) AS n_kept, count(id) FILTER (NOT kept) AS n_dropped,
    CAST(coalesce(sum(qty) FILTER (kept), 0) AS BIGINT) AS kept_qty
FROM judged
GROUP BY ALL
