SELECT *, (rank() OVER (ORDER BY positive_ratio DESC, total_comments DESC))::INT AS author_rank
FROM $author_sentiment
QUALIFY author_rank <= 20
