-- uses: lines
WITH RECURSIVE walks AS (
    SELECT sku, sku AS reached, [sku] AS visited FROM sku_catalog
    UNION ALL
    SELECT w.sku, replaced_by, list_append(visited, replaced_by)
    FROM walks w JOIN sku_catalog c ON c.sku = w.reached
    WHERE replaced_by IS NOT NULL AND NOT list_contains(visited, replaced_by)
),
ends AS (SELECT * FROM walks WHERE reached NOT IN (SELECT sku FROM sku_catalog WHERE replaced_by IS NOT NULL)),
members AS (
    SELECT sku, coalesce(reached, sku) AS current_sku, CAST(len(visited) - 1 AS INT) AS hops, reached IS NULL AS looped,
        CAST(coalesce(sold, 0) AS BIGINT) AS own_qty
    FROM sku_catalog
    LEFT JOIN ends USING (sku)
    LEFT JOIN (SELECT sku, sum(qty) AS sold FROM lines WHERE day <= DATE '2025-10-28' GROUP BY sku) USING (sku)
)
SELECT *, CAST(sum(own_qty) OVER (PARTITION BY current_sku) AS BIGINT) AS family_qty FROM members
