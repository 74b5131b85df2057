-- Bookable lines of the allowed channels through the report date.
-- uses: lines
SELECT * REPLACE (channel_key AS channel)
FROM lines
WHERE day <= DATE '2025-10-28' AND channel_key IN ('online', 'retail', 'wholesale')
    AND sku IS NOT NULL AND qty IS NOT NULL
