SELECT * FROM $sentiment_windows_backfill
WHERE window_end <= (SELECT max(posted_at) - INTERVAL 10 MINUTE FROM $silver_comments)
