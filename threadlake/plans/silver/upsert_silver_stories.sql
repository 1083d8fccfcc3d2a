SELECT id, author, title, url, domain, score, descendants, text_clean, posted_at,
       CASE WHEN source = 'bronze' THEN 'kept'
            WHEN count(*) OVER (PARTITION BY id) = 2 THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM $newest_items
WHERE topic = 'stories'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source = 'topic' DESC) = 1
