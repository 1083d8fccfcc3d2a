-- Walks down from the stories, so comments on loops are never reached.
WITH RECURSIVE links AS (
    SELECT id, parent, EXISTS (FROM raw_stories WHERE raw_stories.id = parent) AS under_story
    FROM $newest_items
    WHERE source = 'bronze' AND topic = 'comments'
),
rooted AS (
    SELECT id, parent AS story_id, 1 AS depth FROM links WHERE under_story
    UNION ALL
    SELECT links.id, story_id, depth + 1
    FROM links JOIN rooted ON links.parent = rooted.id AND NOT under_story
)
SELECT id, parent, story_id, depth FROM links LEFT JOIN rooted USING (id)
