SELECT id, author, parent, text_clean, posted_at, sentiment_result
FROM $silver_comments JOIN $text_labels USING (text_clean)
