SELECT window_start, window_end,
       (row_number() OVER (PARTITION BY window_start ORDER BY occurrences DESC, keyword))::INT
           AS place,
       keyword, occurrences
FROM $keywords_real_time
QUALIFY place <= 10
