-- uses: daily_stock, plan_state
WITH RECURSIVE due AS (
    SELECT sku, greatest(date_trunc('month', due_on), DATE '2025-11-01') AS month, CAST(sum(qty) AS BIGINT) AS qty
    FROM plan_state
    WHERE status = 'open' AND due_on > DATE '2025-10-28'
    GROUP BY ALL
),
months AS (
    SELECT sku, DATE '2025-10-01' AS month, CAST(0 AS BIGINT) AS opening, CAST(0 AS BIGINT) AS planned,
        CAST(greatest(ceil(sum(if(day BETWEEN DATE '2025-07-01' AND DATE '2025-09-30', shipped, 0)) / 3), 0) AS BIGINT)
            AS demand,
        greatest(arg_max(stock, day), 0) AS closing, CAST(0 AS BIGINT) AS shortfall
    FROM daily_stock
    GROUP BY sku
    UNION ALL
    SELECT m.sku, CAST(m.month + INTERVAL 1 MONTH AS DATE), closing, coalesce(qty, 0), demand,
        greatest(closing + coalesce(qty, 0) - demand, 0), greatest(demand - closing - coalesce(qty, 0), 0)
    FROM months m LEFT JOIN due ON due.sku = m.sku AND due.month = m.month + INTERVAL 1 MONTH
    WHERE m.month < DATE '2026-04-01'
)
SELECT * FROM months WHERE month > DATE '2025-10-01'
