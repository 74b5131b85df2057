-- Net units sold per SKU, allowed channel (as spelled) and UTC month, through the as-of date.
WITH lines AS (
    SELECT DISTINCT line_id, sku, channel, utc_month(shipped_at) AS month, qty
    FROM shipment_lines
    WHERE shipped_at < utc_day_end(:today) AND is_allowed_channel(channel)
)
SELECT sku, channel, month, CAST(sum(qty) AS DOUBLE) AS qty
FROM lines
GROUP BY sku, channel, month;
