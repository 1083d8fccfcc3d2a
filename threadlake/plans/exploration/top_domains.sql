SELECT domain, count(*) AS story_count
FROM $silver_stories
WHERE domain <> ''
GROUP BY domain
ORDER BY story_count DESC, domain
LIMIT 5
