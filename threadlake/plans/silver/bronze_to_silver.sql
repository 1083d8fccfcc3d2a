SELECT 'bronze' AS layer, 'stories' AS table_name, count(*) AS row_count,
       count(DISTINCT id) AS distinct_ids
FROM raw_stories
UNION ALL SELECT 'bronze', 'comments', count(*), count(DISTINCT id) FROM raw_comments
UNION ALL SELECT 'silver', 'stories', count(*), count(DISTINCT id) FROM $silver_stories
UNION ALL SELECT 'silver', 'comments', count(*), count(DISTINCT id) FROM $silver_comments
