-- uses: plan_state, receipts
SELECT po_line_id, sku, supplier_id, due_on, CAST(qty AS BIGINT) AS ordered,
    CAST(coalesce(total, 0) AS BIGINT) AS received, ordered - received AS outstanding,
    CAST(if(due_on > DATE '2025-10-28', 0, DATE '2025-10-28' - due_on) AS INT) AS overdue_days
FROM plan_state
LEFT JOIN (SELECT po_line_id, sum(qty) AS total FROM receipts WHERE day <= DATE '2025-10-28' GROUP BY ALL)
    USING (po_line_id)
WHERE status = 'open' AND outstanding > 0
