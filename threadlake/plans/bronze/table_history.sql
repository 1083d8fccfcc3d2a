SELECT batch_no AS version_no, min(ingested_at) AS committed_at, 'APPEND' AS operation,
       count(*) AS rows_added, (sum(count(*)) OVER (ORDER BY batch_no))::BIGINT AS total_rows
FROM raw_stories
GROUP BY batch_no
