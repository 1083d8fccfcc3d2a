SELECT id, author, parent, text_clean, posted_at, ingested_at
FROM $newest_live_comments
WHERE source = 'bronze'
