-- uses: lines, receipts, revisions
WITH dates AS (
    SELECT CAST(unnest(generate_series(DATE '2024-11-28', DATE '2025-10-28', INTERVAL 1 MONTH)) AS DATE) AS as_of
),
states AS (
    SELECT * FROM revisions JOIN dates ON day <= as_of AND loaded_on <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, po_line_id ORDER BY revised_at DESC, revision_id DESC) = 1
),
entries AS (
    SELECT as_of, sku, 'received' AS kind, qty FROM receipts JOIN dates ON day <= as_of AND loaded_on <= as_of
    UNION ALL SELECT as_of, sku, 'shipped', qty FROM lines JOIN dates ON day <= as_of AND loaded_on <= as_of
    UNION ALL SELECT as_of, sku, 'planned', qty FROM states WHERE status = 'open' AND due_on > as_of
)
SELECT as_of, sku,
    CAST(sum(if(kind = 'received', qty, 0)) AS BIGINT) AS received,
    CAST(sum(if(kind = 'shipped', qty, 0)) AS BIGINT) AS shipped,
    received - shipped AS stock,
    CAST(sum(if(kind = 'planned', qty, 0)) AS BIGINT) AS planned
FROM entries
WHERE sku IS NOT NULL AND qty IS NOT NULL
GROUP BY as_of, sku
