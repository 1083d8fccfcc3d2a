WITH objects AS (
    SELECT item_id, body, CASE WHEN json_valid(body) THEN body::JSON END AS item
    FROM api_responses
),
stories AS (
    SELECT * FROM objects
    WHERE item_id IN (SELECT unnest(story_ids[1:100]) FROM front_page_polls)
      AND json_type(item) = 'OBJECT' AND (item ->> 'type') = 'story'
),
replies AS (
    SELECT unnest(try(CAST(item -> 'kids' AS BIGINT[]))[1:30]) AS item_id
    FROM stories
    WHERE regexp_full_match(item -> 'kids', '\[((-?\d+|null),?)*\]')
)
SELECT 'stories' AS topic, item_id::VARCHAR AS msg_key, body AS msg_value FROM stories
UNION ALL
SELECT 'comments', item_id::VARCHAR, body
FROM objects
WHERE item_id IN (FROM replies) AND json_type(item) = 'OBJECT' AND len(json_keys(item)) > 0
