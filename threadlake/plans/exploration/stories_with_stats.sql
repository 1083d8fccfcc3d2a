SELECT stories.id, title, score, nullif(count(story_id), 0) AS actual_comments,
       avg(word_count) AS avg_word_count, avg(quality_score) AS avg_quality
FROM $silver_story_features AS stories LEFT JOIN $silver_comment_features ON story_id = stories.id
GROUP BY ALL
