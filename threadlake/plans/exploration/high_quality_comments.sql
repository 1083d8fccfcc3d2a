SELECT id, author, word_count, quality_score, text_clean FROM $comment_measures WHERE points > 9000
