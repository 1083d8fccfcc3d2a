-- The stored vectors that have 100 finite numbers.
SELECT word, embedding
FROM word_vectors
WHERE len(embedding) = 100 AND len(list_filter(embedding, lambda number: isfinite(number))) = 100
