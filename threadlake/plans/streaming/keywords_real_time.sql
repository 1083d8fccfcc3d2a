SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, keyword,
       count(*) AS occurrences
FROM (
    SELECT keyword,
           time_bucket(INTERVAL 2 MINUTE, posted_at) - to_minutes(unnest([0, 2, 4, 6, 8]))
               AS window_start
    FROM $comment_tokens JOIN $silver_comments USING (id)
    WHERE NOT is_stop AND posted_at IS NOT NULL
)
GROUP BY window_start, keyword
