SELECT * EXCLUDE (source)
FROM $domain_tallies
WHERE source = 'topic' AND comment_count >= 5
ORDER BY comment_count DESC, domain
LIMIT 20
