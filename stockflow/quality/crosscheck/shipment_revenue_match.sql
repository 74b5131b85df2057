-- uses: lines, postings
WITH matched AS (
    SELECT line_id, l.line_id IS NULL AS no_line, qty * CAST(unit_price AS DECIMAL(38, 2)) AS expected,
        coalesce(total, 0) AS posted, coalesce(n, 0) AS n_postings
    FROM lines l
    FULL JOIN (SELECT line_id, sum(amount) AS total, count(*) AS n FROM postings WHERE line_id IS NOT NULL GROUP BY ALL)
        USING (line_id)
)
SELECT line_id,
    CASE
        WHEN no_line THEN 'no_shipment'
        WHEN expected IS NULL THEN 'unpriced'
        WHEN posted = expected THEN 'none'
        WHEN n_postings = 0 THEN 'unposted'
        ELSE 'mismatch'
    END AS finding,
    expected, posted, n_postings
FROM matched
WHERE finding <> 'none'
