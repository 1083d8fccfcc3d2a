SELECT sentiment_result, count(*) AS comment_count FROM $gold_comments_sentiment GROUP BY ALL
