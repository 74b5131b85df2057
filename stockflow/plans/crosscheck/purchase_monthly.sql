-- uses: receipts
SELECT sku, month, CAST(sum(qty) AS DOUBLE) AS qty FROM receipts WHERE day <= DATE '2025-10-28' GROUP BY ALL
