SELECT 'volume' AS panel, (row_number() OVER (ORDER BY comment_count DESC, domain))::INT AS place, *
FROM $gold_sentiment_by_domain
QUALIFY place <= 15
UNION ALL
SELECT 'positivity', (row_number() OVER (ORDER BY positive_pct DESC, domain))::INT AS place, *
FROM $gold_sentiment_by_domain
QUALIFY place <= 10
