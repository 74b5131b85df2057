-- uses: budget
SELECT sku, channel_key AS channel, month, count(*) AS n_rows, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    count(DISTINCT qty) FILTER (isfinite(qty)) AS n_values,
    min(qty) FILTER (isfinite(qty)) AS min_qty,
    max(qty) FILTER (isfinite(qty)) AS max_qty
FROM budget
WHERE sku IS NOT NULL AND channel_key IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
