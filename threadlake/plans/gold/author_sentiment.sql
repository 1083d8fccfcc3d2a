SELECT author, count(*) AS total_comments,
       count(*) FILTER (sentiment_result = 'pos') AS positive_count,
       count(*) FILTER (sentiment_result = 'neg') AS negative_count,
       floor(10000 * positive_count / total_comments + 0.5) / 100 AS positive_ratio
FROM $gold_comments_sentiment
GROUP BY author
HAVING total_comments >= 3
