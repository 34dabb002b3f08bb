-- Every window of every item against every place of every document.
WITH docs AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS width
    FROM benchmark
),
windows AS (
    SELECT DISTINCT item_id, width,
           unnest([array_to_string(words[at_word:at_word + width - 1], ' ')
                   FOR at_word IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE width > 0
),
places AS (
    SELECT row_no, unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([array_to_string(words[at_word:at_word + width - 1], ' ')
                   FOR at_word IN range(1, len(words) - width + 2)]) AS passage
    FROM docs, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT row_no, item_id, unnest(range(first_word, first_word + width)) AS word_no
          FROM places JOIN windows USING (passage))
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
