SELECT id, token_no, token, normalized,
       normalized IN (
           SELECT lower(word) FROM stop_words WHERE regexp_full_match(word, '[A-Za-z]+')
       ) AS is_stop,
       CASE WHEN normalized NOT IN (
           SELECT lower(word) FROM stop_words WHERE regexp_full_match(word, '[A-Za-z]+')
       ) THEN coalesce(lemma, normalized) END AS keyword
FROM (
    SELECT id, generate_subscripts(tokens, 1)::INT AS token_no, unnest(tokens) AS token,
           lower(unnest(tokens)) AS normalized
    FROM (SELECT id, regexp_extract_all(text_clean, '[A-Za-z]+') AS tokens FROM $silver_comments)
) LEFT JOIN lemma_forms ON form = normalized
