WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word, len(words) AS size
    FROM texts
),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS passage
    FROM placed
    QUALIFY place + 49 <= size
),
repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place, true AS goes FROM repeats
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (goes IS NULL), '')) AS kept_sha256
FROM texts LEFT JOIN placed USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
