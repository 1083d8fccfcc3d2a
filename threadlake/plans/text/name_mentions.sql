-- The mentions in every clean text of either source: the longest name at each token, taken from
-- left to right unless it starts inside the previous mention.
WITH RECURSIVE pieces AS (
    SELECT text_clean, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no, text_no
    FROM (
        SELECT text_clean, row_number() OVER () AS text_no,
               regexp_split_to_array(text_clean, '[^A-Za-z0-9]') AS pieces
        FROM (SELECT DISTINCT text_clean FROM $item_copies WHERE topic = 'comments')
    )
),
placed AS (
    SELECT *, (sum(length(piece) + 1) OVER (PARTITION BY text_no ORDER BY piece_no)
               - length(piece))::INT AS start_pos
    FROM pieces
),
candidates AS MATERIALIZED (
    SELECT text_no, text_clean, start_pos, phrase, entity_type,
           row_number() OVER (PARTITION BY text_no ORDER BY start_pos, length(phrase) DESC) AS step
    FROM placed JOIN entity_names ON piece = split_part(phrase, ' ', 1)
    WHERE regexp_full_match(phrase, '[A-Za-z0-9]+( [A-Za-z0-9]+)*')
      AND substr(text_clean, start_pos, length(phrase)) = phrase
      AND NOT regexp_matches(substr(text_clean, start_pos + length(phrase), 1), '[A-Za-z0-9]')
),
walk AS (
    SELECT text_no, step, true AS taken, start_pos + length(phrase) AS free_from
    FROM candidates
    WHERE step = 1
    UNION ALL
    SELECT next.text_no, next.step, start_pos >= free_from,
           CASE WHEN start_pos >= free_from THEN start_pos + length(phrase) ELSE free_from END
    FROM walk JOIN candidates AS next ON next.text_no = walk.text_no AND next.step = walk.step + 1
)
SELECT text_clean, start_pos, phrase AS entity_text, entity_type
FROM candidates JOIN walk USING (text_no, step)
WHERE taken
