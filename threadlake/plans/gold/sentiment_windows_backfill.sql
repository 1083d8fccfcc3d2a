SELECT time_bucket(INTERVAL 5 MINUTE, posted_at) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS total_comments,
       count(*) FILTER (sentiment_result = 'pos') AS positive_count,
       count(*) FILTER (sentiment_result = 'neg') AS negative_count,
       floor(10000 * positive_count / total_comments + 0.5) / 100 AS positive_ratio
FROM $gold_comments_sentiment
WHERE posted_at IS NOT NULL
GROUP BY window_start
