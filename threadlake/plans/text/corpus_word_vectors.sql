SELECT word, occurrences, embedding IS NOT NULL AS has_vector,
       coalesce(embedding, repeat([0]::FLOAT[], 100)) AS embedding
FROM (SELECT normalized AS word, count(*) AS occurrences FROM $comment_tokens GROUP BY normalized)
LEFT JOIN $usable_vectors USING (word)
