-- Every run of a document's words against every window of a benchmark item, without hashes or filters.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
places AS (
    SELECT is_item, id, n_words, place,
        list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT is_item, id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts)
),
windows AS (
    SELECT DISTINCT id AS item_id, len(ahead) AS width, ahead AS phrase
    FROM places
    WHERE is_item AND len(ahead) = least(n_words, 10)
),
runs AS (
    SELECT id, place, ahead[:width] AS phrase
    FROM places JOIN (SELECT DISTINCT width FROM windows) ON width <= len(ahead)
    WHERE NOT is_item
),
hits AS (
    SELECT id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM (SELECT id, item_id, unnest(range(place, place + width)) AS hit FROM runs JOIN windows USING (phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
