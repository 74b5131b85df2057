-- uses: allowed_lines
SELECT sku, channel, month,
    CAST(sum(if(loaded_on <= last_day(month) + 5, qty, 0)) AS BIGINT) AS reported_qty,
    CAST(sum(qty) AS BIGINT) AS current_qty,
    current_qty - reported_qty AS change,
    count(*) FILTER (loaded_on > last_day(month) + 5) AS n_late_lines,
    max(loaded_on) AS last_loaded_on
FROM allowed_lines
WHERE loaded_on <= DATE '2025-10-28'
GROUP BY sku, channel, month
HAVING change <> 0
