SELECT * FROM $gold_sentiment_by_domain
