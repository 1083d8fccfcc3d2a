WITH changes AS (FROM $newest_items WHERE source = 'topic' AND topic = 'comments')
SELECT id, author, parent, text_clean, posted_at, 'kept' AS merge_action
FROM $silver_comments ANTI JOIN changes USING (id)
UNION ALL
SELECT id, author, parent, text_clean, posted_at,
       CASE WHEN id IN (SELECT id FROM $silver_comments) THEN 'updated' ELSE 'inserted' END
FROM changes
WHERE live AND text_clean <> ''
