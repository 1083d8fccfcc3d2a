SELECT author, count(*) AS comment_count
FROM $silver_comments
GROUP BY author
ORDER BY comment_count DESC, author NULLS LAST
LIMIT 10
