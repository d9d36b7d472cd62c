-- A word goes if one of the 35 windows that can cover it occurs twice.
WITH texts AS (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
),
windows AS (
    SELECT
        *,
        string_agg(word, ' ') OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS run
    FROM places
),
counted AS (
    SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY run) > 1 AS repeats FROM windows
),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc, doc_id FROM texts) LEFT JOIN judged USING (doc)
GROUP BY doc, doc_id
