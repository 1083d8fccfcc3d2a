WITH capitalised AS (
    SELECT *,
           (lag(piece) OVER in_text = ' '
            AND regexp_full_match(lag(piece, 2) OVER in_text, '[A-Z][a-z]+')) IS NOT TRUE AS opens
    FROM $placed_pieces
    WINDOW in_text AS (PARTITION BY id ORDER BY piece_no)
    QUALIFY regexp_full_match(piece, '[A-Z][a-z]+')
),
stretches AS (
    SELECT id, min(start_pos) AS first_pos, string_agg(piece, ' ' ORDER BY start_pos) AS name
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY start_pos) AS stretch_no
        FROM capitalised
    )
    GROUP BY id, stretch_no
    HAVING count(*) >= 2
)
SELECT name AS entity_text, 'MISC' AS entity_type, count(*) AS mentions,
       count(DISTINCT id) AS comment_count
FROM stretches ANTI JOIN $comment_entities AS listed
    ON listed.id = stretches.id
   AND start_pos < first_pos + length(name)
   AND first_pos < start_pos + length(listed.entity_text)
GROUP BY name
