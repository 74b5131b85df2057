-- uses: sales_monthly, revenue_monthly, purchase_monthly, purchase_plan_monthly, invent_eom, transfer_monthly
SELECT 1 AS load_order, 'sales' AS dataset, '1.sales.sql' AS file_name, count(*) AS n_rows, 4 AS n_cols
FROM sales_monthly
UNION ALL SELECT 2, 'revenue', '2.revenue.sql', count(*), 4 FROM revenue_monthly
UNION ALL SELECT 3, 'purchase', '3.purchase.sql', count(*), 3 FROM purchase_monthly
UNION ALL SELECT 4, 'purchase_plan', '4,purchase_plan.sql', count(*), 3 FROM purchase_plan_monthly
UNION ALL SELECT 5, 'invent_eom', '5.invent_eom.sql', count(*), 3 FROM invent_eom
UNION ALL SELECT 6, 'transfer', '6.transfer.sql', count(*), 5 FROM transfer_monthly
