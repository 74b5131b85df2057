-- uses: lines
SELECT month, count(*) AS n_lines, CAST(sum(qty) * 2.5 AS DOUBLE) AS scaled_qty, DATE '2025-10-28' AS today,
    CAST(3 AS DOUBLE) AS min_qty, CAST(1 AS DOUBLE) AS flag, '42' AS code, '2025/10/28' AS stamp,
    'x'' OR ''1''=''1' AS label
FROM lines
WHERE day <= DATE '2025-10-28' AND qty >= 3
GROUP BY month
