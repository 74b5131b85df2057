SELECT po_line_id, revision_id, status, sku, supplier_id, ordered_on, due_on, qty
FROM plan_revisions
QUALIFY row_number() OVER (PARTITION BY po_line_id ORDER BY revised_at DESC, revision_id DESC) = 1
    AND status <> 'cancelled'
