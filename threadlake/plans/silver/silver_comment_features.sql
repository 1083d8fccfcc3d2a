SELECT id, author, story_id, measures.parent, posted_at, text_raw, text_clean, has_text,
       word_count, char_count, has_replies, is_deleted, is_dead, quality_score, item_type
FROM $comment_measures AS measures JOIN $thread_roots USING (id)
