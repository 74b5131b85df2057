-- Budget rows with their cleaned channel, month and quantity.
-- uses: typed_texts
SELECT b.*,
    lower(regexp_replace(channel, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS channel_key,
    m.month, q.number AS qty
FROM budget_rows b
LEFT JOIN typed_texts m ON m.text = b.month_text
LEFT JOIN typed_texts q ON q.text = b.qty_text
