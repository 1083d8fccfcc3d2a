SELECT id, title, score, comment_count, author
FROM $silver_story_features
ORDER BY score DESC NULLS LAST, id
LIMIT 10
