SELECT entity_text, entity_type, count(*) AS mentions
FROM $comment_entities
WHERE entity_text IS NOT NULL
GROUP BY ALL
