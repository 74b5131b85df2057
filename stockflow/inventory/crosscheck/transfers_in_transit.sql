-- uses: transfers
SELECT month_end, sku, to_key AS to_channel, count(*) AS n_transfers, CAST(sum(qty) AS BIGINT) AS qty,
    CAST(month_end - min(moved_on) AS INT) AS oldest_days
FROM (
    SELECT *, last_day(unnest(generate_series(month, DATE '2025-09-01', INTERVAL 1 MONTH))) AS month_end
    FROM transfers
    WHERE sku IS NOT NULL AND qty IS NOT NULL AND channel_key <> to_key
)
WHERE arrived_on IS NULL OR arrived_on > month_end
GROUP BY month_end, sku, to_key
