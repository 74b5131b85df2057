-- uses: counts
WITH usable AS (
    SELECT *, CAST(unnest(generate_series(month, DATE '2025-10-01', INTERVAL 1 MONTH)) AS DATE) AS report_month
    FROM counts
    WHERE day <= DATE '2025-10-28' AND sku IS NOT NULL AND qty >= 0
),
chosen AS (
    SELECT *, month < report_month AS carried FROM usable
    QUALIFY row_number() OVER (PARTITION BY bin_id, report_month ORDER BY counted_at DESC, count_id DESC) = 1
)
SELECT sku, channel_key AS channel, report_month AS month, CAST(sum(qty) AS BIGINT) AS qty, count(*) AS n_bins,
    count(*) FILTER (carried) AS n_carried
FROM chosen
GROUP BY ALL
