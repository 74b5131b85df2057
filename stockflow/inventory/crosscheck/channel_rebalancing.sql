-- uses: channel_movements
WITH positions AS (
    SELECT sku, channel, greatest(coalesce(sum(change), 0), 0) AS stock,
        sum(if(flow = 'shipped' AND qty > 0 AND day >= DATE '2025-07-31', qty, 0)) AS demand
    FROM (SELECT DISTINCT sku, unnest(['online', 'retail', 'wholesale']) AS channel FROM channel_movements)
    LEFT JOIN (SELECT * FROM channel_movements WHERE day <= DATE '2025-10-28') USING (sku, channel)
    GROUP BY ALL
),
shares AS (
    SELECT *, total_stock * demand // total_demand AS whole, total_stock * demand % total_demand AS remainder
    FROM positions
    JOIN (SELECT sku, sum(stock) AS total_stock, sum(demand) AS total_demand FROM positions GROUP BY sku) USING (sku)
    WHERE total_stock > 0 AND total_demand > 0
)
SELECT sku, channel, CAST(stock AS BIGINT) AS stock, CAST(demand AS BIGINT) AS demand,
    CAST(whole + if(
        row_number() OVER (PARTITION BY sku ORDER BY remainder DESC, channel)
            <= total_stock - sum(whole) OVER (PARTITION BY sku), 1, 0
    ) AS BIGINT) AS target,
    CAST(target - stock AS BIGINT) AS move_qty
FROM shares
