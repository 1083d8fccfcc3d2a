SELECT * FROM $gold_comments_sentiment
