SELECT story_id, kid_rank::INT AS kid_rank, kid_id
FROM (
    SELECT id AS story_id, unnest(kids) AS kid_id, generate_subscripts(kids, 1) AS kid_rank
    FROM $newest_items
    WHERE source = 'bronze' AND topic = 'stories'
) ANTI JOIN raw_comments ON id = kid_id
WHERE kid_rank <= 30 AND kid_id IS NOT NULL
