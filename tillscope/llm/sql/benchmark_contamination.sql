-- Every run of words of every document, held against every window of every item.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS first,
           unnest([array_to_string(words[n : n + width - 1], ' ')
                   FOR n IN range(1, len(words) - width + 2)]) AS passage
    FROM texts, widths
    WHERE NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.first, doc.first + doc.width)) AS word
    FROM runs doc JOIN runs item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT id, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (id)
WHERE NOT is_item
