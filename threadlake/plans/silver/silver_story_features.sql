SELECT id, author, title, url, score, descendants AS comment_count, posted_at, text_raw, text_clean,
       coalesce(url <> '', false) AS has_url, text_clean <> '' AS has_text, item_type
FROM $newest_items
WHERE source = 'bronze' AND topic = 'stories'
