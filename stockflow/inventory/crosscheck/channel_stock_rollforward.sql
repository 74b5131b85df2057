-- uses: channel_movements
WITH booked AS (SELECT * FROM channel_movements WHERE day <= DATE '2025-10-28'),
calendar AS (
    SELECT sku, channel, CAST(unnest(generate_series(min(month), DATE '2025-10-01', INTERVAL 1 MONTH)) AS DATE) AS month
    FROM booked
    GROUP BY sku, channel
)
SELECT c.sku, c.channel, c.month,
    CAST(sum(if(b.month < c.month, change, 0)) AS BIGINT) AS opening,
    CAST(sum(if(b.month = c.month AND flow = 'received', qty, 0)) AS BIGINT) AS received,
    CAST(sum(if(b.month = c.month AND flow = 'moved_in', qty, 0)) AS BIGINT) AS moved_in,
    CAST(sum(if(b.month = c.month AND flow = 'moved_out', qty, 0)) AS BIGINT) AS moved_out,
    CAST(sum(if(b.month = c.month AND flow = 'shipped', qty, 0)) AS BIGINT) AS shipped,
    CAST(sum(change) AS BIGINT) AS closing
FROM calendar c JOIN booked b ON b.sku = c.sku AND b.channel IS NOT DISTINCT FROM c.channel AND b.month <= c.month
GROUP BY ALL
