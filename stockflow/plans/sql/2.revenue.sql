-- Net sales amount per SKU, channel (as spelled) and UTC month, through the as-of date, without denied channels.
-- The sum is exact, and becomes a double only at the end.
WITH postings AS (
    SELECT DISTINCT posting_id, sku, channel, utc_month(posted_at) AS month, amount
    FROM revenue_postings
    WHERE posted_at < utc_day_end(:today) AND NOT is_excluded_channel(channel)
)
SELECT sku, channel, month, CAST(sum(amount) AS DOUBLE) AS amount
FROM postings
GROUP BY sku, channel, month;
