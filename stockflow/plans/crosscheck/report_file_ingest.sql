-- uses: typed_texts
WITH files AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS texts,
        string_split(texts[1], chr(9)) AS names
    FROM report_files
),
numbered AS (
    SELECT file_id, names, unnest(texts) AS text, generate_subscripts(texts, 1) AS line_no
    FROM files
    WHERE list_has_all(names, ['sku', 'month'])
),
split AS (
    SELECT file_id, line_no, names, string_split(text, chr(9)) AS cells,
        nullif(cells[list_position(names, 'channel')], '') AS channel
    FROM numbered
    WHERE line_no > 1 AND text <> '' AND len(cells) = len(names)
)
SELECT file_id, CAST(line_no AS INT) AS line_no, nullif(cells[list_position(names, 'sku')], '') AS sku, channel,
    m.month,
    if(list_contains(names, 'qty'), q.number, 0) AS qty,
    if(list_contains(names, 'returns'), r.number, 0) AS "returns"
FROM split
LEFT JOIN typed_texts m ON m.text = cells[list_position(names, 'month')]
LEFT JOIN typed_texts q ON q.text = cells[list_position(names, 'qty')]
LEFT JOIN typed_texts r ON r.text = cells[list_position(names, 'returns')]
WHERE NOT list_contains(names, 'channel')
    OR lower(regexp_replace(channel, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'))
        IN ('online', 'retail', 'wholesale')
