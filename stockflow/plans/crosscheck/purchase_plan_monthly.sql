-- uses: plan_state
SELECT sku, CAST(date_trunc('month', due_on) AS DATE) AS month, CAST(sum(qty) AS DOUBLE) AS qty
FROM plan_state
WHERE status = 'open' AND due_on > DATE '2025-10-28'
GROUP BY ALL
