-- Each order line's latest revision made through the report date.
-- uses: revisions
SELECT * FROM revisions
WHERE day <= DATE '2025-10-28'
QUALIFY row_number() OVER (PARTITION BY po_line_id ORDER BY revised_at DESC, revision_id DESC) = 1
