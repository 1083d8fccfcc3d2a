SELECT domain, count(*) AS comment_count,
       count(*) FILTER (sentiment_result = 'pos') AS positive,
       count(*) FILTER (sentiment_result = 'neg') AS negative,
       floor(10000 * positive / comment_count + 0.5) / 100 AS positive_pct
FROM $gold_comments_sentiment
JOIN $thread_roots USING (id)
JOIN $silver_stories AS stories ON stories.id = story_id
WHERE domain <> ''
GROUP BY domain
HAVING comment_count >= 5
