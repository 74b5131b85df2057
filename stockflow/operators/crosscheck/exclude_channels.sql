SELECT posting_id, line_id, sku, channel, amount
FROM revenue_postings
WHERE lower(regexp_replace(channel, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'))
    IS DISTINCT FROM 'others'
