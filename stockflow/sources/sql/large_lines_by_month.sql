-- Shipment lines of at least a given quantity per UTC month, with their units scaled by a rate.
-- Each row is stamped with the parameters of its run, as they were bound.
WITH lines AS (
    SELECT DISTINCT line_id, utc_month(shipped_at) AS month, qty
    FROM shipment_lines
    WHERE shipped_at < utc_day_end(:today) AND qty >= :min_qty
)
SELECT
    month,
    count(*) AS n_lines,
    sum(qty) * :rate AS scaled_qty,
    :today AS today,
    :min_qty AS min_qty,
    :flag AS flag,
    :code AS code,
    :stamp AS stamp,
    :label AS label
FROM lines
GROUP BY month;
