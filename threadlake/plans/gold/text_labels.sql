-- The lexicon label of every clean comment text of either source.
WITH texts AS (SELECT DISTINCT text_clean FROM $item_copies WHERE topic = 'comments'),
scores AS (
    SELECT text_clean, sum(weight) AS score
    FROM (SELECT *, lower(unnest(regexp_extract_all(text_clean, '[A-Za-z]+'))) AS word FROM texts)
    JOIN sentiment_lexicon USING (word)
    GROUP BY text_clean
)
SELECT text_clean,
       CASE WHEN score > 0 THEN 'pos' WHEN score < 0 THEN 'neg' ELSE 'neutral' END
           AS sentiment_result
FROM texts LEFT JOIN scores USING (text_clean)
