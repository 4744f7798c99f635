WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), word_rows AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
           unnest(range(len(words))) AS place
    FROM split
), runs AS (
    SELECT is_item, id, n_words, place, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM word_rows
), item_windows AS (
    SELECT id AS item_id, len(run) AS width, array_to_string(run, ' ') AS gram
    FROM runs WHERE is_item AND len(run) = least(n_words, 10)
), document_windows AS (
    SELECT id, place, width, array_to_string(run[1:width], ' ') AS gram
    FROM runs JOIN (SELECT DISTINCT width FROM item_windows) ON len(run) >= width
    WHERE NOT is_item
), hit_words AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS place
    FROM document_windows JOIN item_windows USING (gram, width)
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
