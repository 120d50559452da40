WITH worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT 'document' AS kind, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark
    )
),
placed AS (
    SELECT kind, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
),
ahead AS (
    SELECT kind, id, place,
           list(word) OVER (PARTITION BY kind, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
),
windows AS (
    SELECT id AS item_id, words FROM ahead WHERE kind = 'item' AND (len(words) = 10 OR place = 1)
),
hits AS (
    SELECT d.id, w.item_id, unnest(range(d.place, d.place + len(w.words))) AS place
    FROM ahead d JOIN windows w ON d.words[1] = w.words[1] AND d.words[:len(w.words)] = w.words
    WHERE d.kind = 'document'
),
found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.id IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (id)
WHERE kind = 'document'
