SELECT id, author, title, url, domain, score, descendants, text_clean, posted_at, ingested_at
FROM $newest_items
WHERE source = 'bronze' AND topic = 'stories'
