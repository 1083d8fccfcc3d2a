-- Every topic record with the fields of its JSON object; a field of the wrong type is null.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS text FROM topic_records
),
objects AS (
    SELECT *,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text::JSON END AS item
    FROM texts
)
SELECT topic, src_partition, src_offset, sent_at, msg_value, item IS NOT NULL AS is_object,
       TRY_CAST(regexp_extract(item -> 'id', '^-?\d+\z') AS BIGINT) AS id,
       item ->> 'type' AS item_type,
       item ->> 'by' AS author,
       TRY_CAST(regexp_extract(item -> 'time', '^-?\d+\z') AS BIGINT) AS unix_time,
       item ->> 'title' AS title,
       item ->> 'url' AS url,
       item ->> 'text' AS text_raw,
       TRY_CAST(regexp_extract(item -> 'score', '^-?\d+\z') AS INT) AS score,
       TRY_CAST(regexp_extract(item -> 'descendants', '^-?\d+\z') AS INT) AS descendants,
       TRY_CAST(regexp_extract(item -> 'parent', '^-?\d+\z') AS BIGINT) AS parent,
       CASE WHEN regexp_full_match(item -> 'kids', '\[((-?\d+|null),?)*\]')
            THEN try(CAST(item -> 'kids' AS BIGINT[])) END AS kids,
       TRY_CAST(regexp_extract(item -> 'deleted', '^(true|false)') AS BOOLEAN) AS deleted,
       TRY_CAST(regexp_extract(item -> 'dead', '^(true|false)') AS BOOLEAN) AS dead
FROM objects
