-- uses: lines
WITH RECURSIVE edges AS (
    SELECT kit_sku, component_sku, max(qty) AS units FROM kit_components WHERE qty > 0 GROUP BY ALL
),
reachable AS (
    SELECT kit_sku AS origin, component_sku AS reached FROM edges
    UNION
    SELECT origin, component_sku FROM reachable JOIN edges ON kit_sku = reached
),
sound AS (
    SELECT * FROM edges
    WHERE kit_sku NOT IN (
        SELECT origin FROM reachable WHERE reached IN (SELECT origin FROM reachable WHERE origin = reached)
    )
),
demand AS (
    SELECT sku, month, sum(qty) AS qty, true AS direct
    FROM lines
    WHERE day <= DATE '2025-10-28' AND sku IS NOT NULL AND qty IS NOT NULL
    GROUP BY sku, month
    UNION ALL
    SELECT component_sku, month, qty * units, false FROM demand JOIN sound ON kit_sku = sku
)
SELECT sku, month, CAST(sum(if(direct, qty, 0)) AS BIGINT) AS direct_qty,
    CAST(sum(if(direct, 0, qty)) AS BIGINT) AS kit_qty
FROM demand
WHERE sku NOT IN (SELECT kit_sku FROM sound)
GROUP BY ALL
