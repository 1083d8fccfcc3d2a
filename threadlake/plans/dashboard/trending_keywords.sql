SELECT (row_number() OVER (ORDER BY window_start DESC, occurrences DESC, keyword))::INT AS place, *
FROM $keywords_real_time
QUALIFY place <= 20
