SELECT src_partition, src_offset, id, item_type, author, unix_time, text_raw, parent, kids,
       deleted, dead, posted_at
FROM $item_copies
WHERE source = 'topic' AND topic = 'comments'
