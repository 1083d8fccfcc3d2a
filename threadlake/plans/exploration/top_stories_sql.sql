SELECT title, score, count(story_id) AS comment_count, avg(quality_score) AS avg_quality
FROM $silver_story_features AS stories LEFT JOIN $silver_comment_features ON story_id = stories.id
GROUP BY title, score
ORDER BY score DESC NULLS LAST, title NULLS LAST
LIMIT 10
