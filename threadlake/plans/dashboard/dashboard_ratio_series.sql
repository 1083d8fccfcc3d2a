SELECT row_number() OVER (ORDER BY window_start) AS place, window_start, positive_ratio
FROM $sentiment_real_time
