-- Units on open order lines that are due after the as-of date, per SKU and due month.
-- A line's state is its latest revision made through that date.
WITH revisions AS (
    SELECT
        status, sku, due_on, qty,
        row_number() OVER (PARTITION BY po_line_id ORDER BY revised_at DESC, revision_id DESC) AS recency
    FROM plan_revisions
    WHERE revised_at < utc_day_end(:today)
)
SELECT sku, trunc(due_on, 'month') AS month, CAST(sum(qty) AS DOUBLE) AS qty
FROM revisions
WHERE recency = 1 AND status = 'open' AND due_on > :today
GROUP BY sku, trunc(due_on, 'month');
