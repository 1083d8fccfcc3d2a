-- The newest live copy of each comment in each source, if that copy has text.
SELECT * FROM $item_copies
WHERE topic = 'comments' AND id IS NOT NULL AND live
QUALIFY row_number() OVER (
    PARTITION BY source, id ORDER BY arrived_at DESC, src_offset DESC, src_partition DESC
) = 1 AND text_clean <> ''
