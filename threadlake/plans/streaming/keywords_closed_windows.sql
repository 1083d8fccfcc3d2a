SELECT * FROM $keywords_real_time
WHERE window_end <= (
    SELECT max(posted_at) - INTERVAL 10 MINUTE FROM $comment_keywords WHERE len(keywords) > 0
)
