-- uses: revisions, plan_state, receipts
WITH first_terms AS (
    SELECT * FROM revisions
    WHERE day <= DATE '2025-10-28'
    QUALIFY row_number() OVER (PARTITION BY po_line_id ORDER BY revised_at, revision_id) = 1
),
delivered AS (
    SELECT f.po_line_id, supplier_id, due_on, f.qty,
        coalesce(sum(r.qty), 0) AS received,
        coalesce(sum(r.qty) FILTER (r.day <= due_on), 0) AS in_time,
        min(r.day - ordered_on) FILTER (r.qty > 0) AS lead_days
    FROM first_terms f LEFT JOIN receipts r ON r.po_line_id = f.po_line_id AND r.day <= DATE '2025-10-28'
    WHERE supplier_id IS NOT NULL AND ordered_on IS NOT NULL AND due_on <= DATE '2025-10-28' AND f.qty > 0
        AND f.po_line_id IN (SELECT po_line_id FROM plan_state WHERE status <> 'cancelled')
    GROUP BY ALL
)
SELECT supplier_id, CAST(year(due_on) AS INT) AS year, count(*) AS n_lines,
    count(*) FILTER (in_time >= qty) AS n_on_time, sum(received) / sum(qty) AS fill_rate,
    quantile_cont(lead_days, 0.5) AS median_lead, quantile_cont(lead_days, 0.9) AS p90_lead
FROM delivered
GROUP BY ALL
