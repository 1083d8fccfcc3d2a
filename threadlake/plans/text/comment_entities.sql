SELECT id, author, coalesce(start_pos, 0) AS start_pos, entity_text, entity_type
FROM $silver_comments LEFT JOIN $name_mentions USING (text_clean)
