SELECT *,
       floor(1000 * positive_count / greatest(total_comments, 1) + 0.5) / 10 AS positive_pct,
       floor(1000 * negative_count / greatest(total_comments, 1) + 0.5) / 10 AS negative_pct
FROM (
    SELECT coalesce(sum(total_comments), 0)::BIGINT AS total_comments,
           coalesce(sum(positive_count), 0)::BIGINT AS positive_count,
           coalesce(sum(negative_count), 0)::BIGINT AS negative_count
    FROM $sentiment_real_time
)
