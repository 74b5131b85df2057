-- uses: lines
SELECT tag, CAST(year(day) AS INT) AS year, count(*) AS n_lines, count(DISTINCT sku) AS n_skus,
    CAST(sum(qty) AS BIGINT) AS qty
FROM lines JOIN (SELECT DISTINCT sku, unnest(tags) AS tag FROM sku_catalog) USING (sku)
WHERE tag IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
