-- Every comment cut into tokens and the gaps between them, each with its position.
SELECT *,
       (sum(length(piece)) OVER (PARTITION BY id ORDER BY piece_no) - length(piece) + 1)::INT
           AS start_pos
FROM (
    SELECT id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no
    FROM (
        SELECT id, regexp_extract_all(text_clean, '[A-Za-z0-9]+|[^A-Za-z0-9]+') AS pieces
        FROM $silver_comments
    )
)
