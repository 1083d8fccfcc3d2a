SELECT stories.id, descendants AS declared_comments, count(depth) AS collected_comments,
       count(*) FILTER (depth = 1) AS direct_replies, coalesce(max(depth), 0) AS max_depth,
       count(DISTINCT comments.author) AS author_count
FROM $silver_stories AS stories
LEFT JOIN $thread_roots AS roots ON story_id = stories.id
LEFT JOIN $comment_measures AS comments ON comments.id = roots.id
GROUP BY ALL
