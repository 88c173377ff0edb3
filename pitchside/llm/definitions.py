"""Reference DuckDB SQL for the queries expressible in SQL, written for clarity rather than scale."""

EXACT_COPY_GROUPS_SQL = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id,
       max(doc_id) OVER equals AS keep_id,
       count(*) OVER equals AS group_size,
       doc_id = max(doc_id) OVER equals AS kept,
       sha256(text) AS text_sha256
FROM texts
WINDOW equals AS (PARTITION BY text)
"""

NOVEL_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
), windows AS (
    SELECT doc_id, place,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                       ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM words
    QUALIFY place + 49 <= n_words
), repeats AS (
    SELECT doc_id, place, true AS repeated
    FROM windows
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), judged AS (
    SELECT doc_id, place, word,
           count(repeated) OVER (PARTITION BY doc_id ORDER BY place
                                 ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) > 0 AS removed
    FROM words LEFT JOIN repeats USING (doc_id, place)
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
