-- Every value of the four measures that exploration summarises.
SELECT 'score' AS column_name, score::DOUBLE AS value FROM $silver_story_features
UNION ALL SELECT 'comment_count', comment_count FROM $silver_story_features
UNION ALL SELECT 'word_count', word_count FROM $comment_measures
UNION ALL SELECT 'quality_score', quality_score FROM $comment_measures
