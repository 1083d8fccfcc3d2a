SELECT keyword, occurrences FROM $keyword_counts ORDER BY occurrences DESC, keyword LIMIT 50
