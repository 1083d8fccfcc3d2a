SELECT story_id, min(polled_at) AS first_listed_at, min(place)::INT AS best_rank,
       count(DISTINCT poll_id) AS poll_count
FROM (
    SELECT poll_id, polled_at, unnest(story_ids) AS story_id,
           generate_subscripts(story_ids, 1) AS place
    FROM front_page_polls
) ANTI JOIN raw_stories ON id = story_id
WHERE place <= 100 AND story_id IS NOT NULL
GROUP BY story_id
