SELECT domain,
       (row_number() OVER (PARTITION BY domain ORDER BY count(*) DESC, keyword))::INT AS place,
       keyword, count(*) AS occurrences
FROM $comment_tokens
JOIN $silver_comments USING (id)
JOIN $silver_stories AS stories ON stories.id = parent
WHERE domain <> '' AND length(keyword) > 2
GROUP BY domain, keyword
QUALIFY place <= 10
