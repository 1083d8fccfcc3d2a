SELECT 'comments_sentiment' AS table_name, count(*) AS row_count,
       count(*) FILTER (sentiment_result = 'pos') AS total
FROM $gold_comments_sentiment
UNION ALL
SELECT 'entities', count(*), coalesce(sum(mentions), 0)::BIGINT FROM $gold_entities
UNION ALL
SELECT 'keywords', count(*), coalesce(sum(occurrences), 0)::BIGINT FROM $gold_keywords
UNION ALL
SELECT 'sentiment_by_domain', count(*), coalesce(sum(comment_count), 0)::BIGINT
FROM $gold_sentiment_by_domain
