SELECT src_partition, src_offset, id, item_type, author, unix_time, title, url, text_raw, score,
       descendants, kids, posted_at
FROM $item_copies
WHERE source = 'topic' AND topic = 'stories'
