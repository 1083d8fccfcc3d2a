"""Comment text analysis: sentences, tokens, keywords, entities and embeddings."""
