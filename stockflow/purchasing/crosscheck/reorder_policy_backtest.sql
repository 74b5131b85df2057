-- uses: lines
WITH RECURSIVE sold AS (
    SELECT sku, datediff('month', DATE '2024-01-01', month) AS t, sum(qty) AS qty FROM lines WHERE qty > 0 GROUP BY ALL
),
months AS (
    SELECT sku, cover, t, (CAST(lead_days AS BIGINT) + 29) // 30 AS lag, greatest(coalesce(pack_size, 1), 1) AS pack,
        coalesce(qty, 0) AS demand,
        (sum(coalesce(qty, 0)) OVER (PARTITION BY sku, cover ORDER BY t ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
            * ((CAST(lead_days AS BIGINT) + 29) // 30 + cover) + 2) // 3 AS target
    FROM sku_catalog CROSS JOIN (VALUES (1), (2), (3)) c(cover) CROSS JOIN range(-3, 21) m(t)
    LEFT JOIN sold USING (sku, t)
    WHERE lead_days > 0
),
replay AS (
    SELECT sku, cover, CAST(-1 AS BIGINT) AS t, target AS stock, CAST([] AS HUGEINT[]) AS orders,
        CAST(0 AS HUGEINT) AS demand, CAST(0 AS HUGEINT) AS lost
    FROM months
    WHERE t = 0
    UNION ALL
    SELECT sku, cover, t, greatest(on_hand - demand, 0),
        list_append(orders, (greatest(target - on_hand - outstanding, 0) + pack - 1) // pack * pack),
        demand, greatest(demand - on_hand, 0)
    FROM (
        SELECT m.*, r.orders, r.stock + if(m.t >= m.lag, r.orders[m.t - m.lag + 1], 0) AS on_hand,
            coalesce(list_sum(r.orders[greatest(m.t - m.lag + 2, 1):]), 0) AS outstanding
        FROM replay r JOIN months m ON m.sku = r.sku AND m.cover = r.cover AND m.t = r.t + 1
    )
)
SELECT sku, cover, CAST(sum(demand) AS BIGINT) AS demand_qty, CAST(sum(lost) AS BIGINT) AS lost_qty,
    CAST(sum(orders[-1]) AS BIGINT) AS ordered_qty, avg(stock) AS avg_stock,
    (demand_qty - lost_qty) / nullif(demand_qty, 0) AS fill_rate
FROM replay
WHERE t >= 0
GROUP BY sku, cover
