-- The wide comment rows without their story, and with the quality score also as whole points.
SELECT id, author, parent, posted_at, text_raw, text_clean, item_type,
       text_clean <> '' AS has_text,
       len(regexp_extract_all(text_clean, '[^ ]+'))::INT AS word_count,
       length(text_clean)::INT AS char_count,
       coalesce(len(kids) > 0, false) AS has_replies,
       deleted IS TRUE AS is_deleted,
       dead IS TRUE AS is_dead,
       CASE WHEN live AND has_text
            THEN 300 * least(word_count, 20) + 1000 * has_replies::INT
                 + 3000 * len(regexp_extract_all(text_clean, '[A-Za-z]')) // char_count
            ELSE 0 END AS points,
       points / 10000 AS quality_score
FROM $newest_items
WHERE source = 'bronze' AND topic = 'comments'
