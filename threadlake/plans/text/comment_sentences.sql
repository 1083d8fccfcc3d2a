SELECT id, generate_subscripts(pieces, 1)::INT AS sentence_no, unnest(pieces) AS sentence
FROM (
    SELECT id,
           split(regexp_replace(text_clean, '([.!?]) ', '\1' || chr(10), 'g'), chr(10)) AS pieces
    FROM $silver_comments
)
