-- The sentiment of the direct replies to every domain, within each source.
SELECT stories.source, stories.domain, count(*) AS comment_count,
       count(*) FILTER (sentiment_result = 'pos') AS positive,
       count(*) FILTER (sentiment_result = 'neg') AS negative,
       floor(10000 * positive / comment_count + 0.5) / 100 AS positive_pct
FROM $newest_live_comments AS comments
JOIN $text_labels USING (text_clean)
JOIN $newest_items AS stories ON stories.id = comments.parent AND stories.source = comments.source
WHERE stories.topic = 'stories' AND stories.domain <> ''
GROUP BY stories.source, stories.domain
