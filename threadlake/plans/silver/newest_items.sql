-- The newest copy of each item in each source, whatever its state.
SELECT * FROM $item_copies
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source, topic, id ORDER BY arrived_at DESC, src_offset DESC, src_partition DESC
) = 1
