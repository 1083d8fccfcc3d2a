-- The earliest copy of each comment in each source that is live and has text.
SELECT * FROM $item_copies
WHERE topic = 'comments' AND id IS NOT NULL AND live AND text_clean <> ''
QUALIFY row_number() OVER (
    PARTITION BY source, id ORDER BY arrived_at, src_offset, src_partition
) = 1
