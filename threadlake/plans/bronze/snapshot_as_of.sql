SELECT id, author, title, url, score, descendants, src_partition, src_offset, batch_no, ingested_at
FROM raw_stories
WHERE batch_no <= 0
