WITH steps AS (
    SELECT * FROM plan_revisions
    QUALIFY row_number() OVER (PARTITION BY po_line_id, revised_at ORDER BY revision_id DESC) = 1
),
openings AS (
    SELECT * FROM steps
    WINDOW by_step AS (PARTITION BY po_line_id ORDER BY revised_at)
    QUALIFY status IS DISTINCT FROM lag(status) OVER by_step
        OR due_on IS DISTINCT FROM lag(due_on) OVER by_step
        OR qty IS DISTINCT FROM lag(qty) OVER by_step
)
SELECT po_line_id, CAST(row_number() OVER by_version AS INT) AS version, status, due_on, qty,
    revised_at AS valid_from, lead(revised_at) OVER by_version AS valid_to,
    CAST(due_on - first(due_on) OVER by_version AS INT) AS slip_days
FROM openings
WINDOW by_version AS (PARTITION BY po_line_id ORDER BY revised_at)
