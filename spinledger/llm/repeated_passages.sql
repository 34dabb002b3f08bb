-- Every window of 13 words, with the smallest id of the documents that hold it.
WITH docs AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT row_no, doc_id, unnest(range(1, len(words) - 11)) AS first_word,
           unnest([array_to_string(words[at_word:at_word + 12], ' ')
                   FOR at_word IN range(1, len(words) - 11)]) AS passage
    FROM docs
),
removed AS (
    SELECT DISTINCT row_no, unnest(range(first_word, first_word + 13)) AS word_no
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY word_no) AS kept_text
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS word_no FROM docs)
    ANTI JOIN removed USING (row_no, word_no)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (row_no)
