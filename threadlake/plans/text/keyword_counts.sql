SELECT keyword, count(*) AS occurrences, count(DISTINCT id) AS comment_count
FROM $comment_tokens
WHERE length(keyword) > 2
GROUP BY keyword
