-- 商品タグ別・年別の出荷実績
-- Shipments per product tag and UTC year.
WITH lines AS (
    -- 再送された行は一度だけ数える (a line delivered again counts once)
    SELECT DISTINCT line_id, sku, year(utc_day(shipped_at)) AS year, qty
    FROM shipment_lines
    WHERE shipped_at IS NOT NULL
),
sku_years AS (
    -- 結合の前に SKU ごとに集計する (summing first keeps a best seller from skewing the join)
    SELECT sku, year, count(*) AS n_lines, sum(qty) AS qty
    FROM lines
    GROUP BY sku, year
),
sku_tags AS (
    SELECT sku, explode(array_distinct(array_compact(tags))) AS tag
    FROM sku_catalog
)
SELECT tag, year, sum(n_lines) AS n_lines, count(*) AS n_skus, sum(qty) AS qty
FROM sku_years JOIN sku_tags USING (sku)
GROUP BY tag, year;
