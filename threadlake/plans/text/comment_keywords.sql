SELECT id, posted_at, coalesce(keywords, []) AS keywords
FROM $silver_comments
LEFT JOIN (
    SELECT id, list(keyword ORDER BY token_no) AS keywords
    FROM $comment_tokens
    WHERE NOT is_stop
    GROUP BY id
) USING (id)
