SELECT (row_number() OVER (ORDER BY occurrences DESC, keyword))::INT AS place, *,
       place <= 20 AS in_top_20
FROM $gold_keywords
QUALIFY place <= 25
