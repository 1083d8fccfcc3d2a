SELECT topic AS table_name,
       CASE WHEN id IS NULL THEN 'no_id'
            WHEN deleted THEN 'deleted'
            WHEN dead THEN 'dead'
            WHEN copy_no > 1 THEN 'superseded'
            WHEN topic = 'comments' AND text_clean = '' THEN 'empty_text'
            ELSE 'kept' END AS outcome,
       count(*) AS row_count
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY topic, id, live ORDER BY ingested_at DESC, src_offset DESC, src_partition DESC
    ) AS copy_no
    FROM $item_copies
    WHERE source = 'bronze'
)
GROUP BY ALL
