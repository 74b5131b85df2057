-- Units moved between two different known channels, per SKU, route (as spelled) and month, through the as-of date.
SELECT sku, channel, to_channel, trunc(moved_on, 'month') AS month, CAST(sum(qty) AS DOUBLE) AS qty
FROM stock_transfers
WHERE moved_on <= :today AND channel_key(channel) <> channel_key(to_channel)
GROUP BY sku, channel, to_channel, trunc(moved_on, 'month');
