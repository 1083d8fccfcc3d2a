SELECT entity_text, entity_type, count(*) AS comment_count,
       count(*) FILTER (sentiment_result = 'pos') AS positive,
       count(*) FILTER (sentiment_result = 'neg') AS negative,
       floor(10000 * positive / comment_count + 0.5) / 100 AS positive_pct
FROM (SELECT DISTINCT id, entity_text, entity_type FROM $comment_entities WHERE start_pos > 0)
JOIN $gold_comments_sentiment USING (id)
GROUP BY entity_text, entity_type
HAVING comment_count >= 5
