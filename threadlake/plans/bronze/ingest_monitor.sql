SELECT topic AS table_name, batch_no, count(*) AS stored_rows,
       count(DISTINCT (src_partition, src_offset)) AS distinct_records,
       count(*) FILTER (id IS NULL) AS rows_without_id,
       count(DISTINCT id) FILTER (batch_no = first_batch_no) AS new_ids,
       max(CASE WHEN posted_at IS NOT NULL
                THEN floor(epoch(ingested_at))::BIGINT - unix_time END) AS max_delay_seconds
FROM (
    SELECT *, min(batch_no) OVER (PARTITION BY topic, id) AS first_batch_no
    FROM $item_copies
    WHERE source = 'bronze'
)
GROUP BY topic, batch_no
