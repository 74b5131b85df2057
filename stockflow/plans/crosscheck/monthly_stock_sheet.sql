-- uses: sales_monthly, revenue_monthly, purchase_monthly, purchase_plan_monthly, invent_eom, transfer_monthly
SELECT sku, month,
    if(s.sku IS NULL, 0, s.total) AS sold,
    CAST(if(r.sku IS NULL, 0, r.total) AS DOUBLE) AS revenue,
    if(p.sku IS NULL, 0, p.total) AS purchased,
    if(n.sku IS NULL, 0, n.total) AS planned,
    if(t.sku IS NULL, 0, t.total) AS transferred,
    i.qty AS stock
FROM (SELECT sku, month, sum(qty) AS total FROM sales_monthly GROUP BY ALL) s
FULL JOIN (SELECT sku, month, sum(CAST(amount AS DECIMAL(38, 2))) AS total FROM revenue_monthly GROUP BY ALL) r
    USING (sku, month)
FULL JOIN (SELECT sku, month, qty AS total FROM purchase_monthly) p USING (sku, month)
FULL JOIN (SELECT sku, month, qty AS total FROM purchase_plan_monthly) n USING (sku, month)
FULL JOIN (SELECT sku, month, sum(qty) AS total FROM transfer_monthly GROUP BY ALL) t USING (sku, month)
FULL JOIN invent_eom i USING (sku, month)
WHERE sku IS NOT NULL
