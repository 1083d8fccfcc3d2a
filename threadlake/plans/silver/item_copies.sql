-- Every copy of every item, whether in bronze or still on a topic, with its cleaned values.
SELECT *,
       deleted IS NOT TRUE AND dead IS NOT TRUE AS live,
       CASE WHEN unix_time BETWEEN 0 AND 253402300799
            THEN make_timestamp(unix_time * 1000000) END AS posted_at,
       regexp_extract(url, 'https?://(?:www\.)?([^/]+)', 1) AS domain,
       (coalesce(text_raw, ''))
           .regexp_replace('<[^>]+>', ' ', 'g')
           .regexp_replace('[ \t-\r]+', ' ', 'g')
           .replace('&#x27;', '''').replace('&#x2F;', '/').replace('&quot;', '"')
           .replace('&amp;', '&').replace('&lt;', '<').replace('&gt;', '>')
           .trim(' ') AS text_clean
FROM (
    SELECT 'bronze' AS source, 'stories' AS topic, ingested_at AS arrived_at, id, item_type, author,
           unix_time, title, url, text_raw, score, descendants, kids, src_partition, src_offset,
           batch_no, ingested_at
    FROM raw_stories
    UNION ALL BY NAME
    SELECT 'bronze' AS source, 'comments' AS topic, ingested_at AS arrived_at, id, item_type,
           author, unix_time, text_raw, parent, kids, deleted, dead, src_partition, src_offset,
           batch_no, ingested_at
    FROM raw_comments
    UNION ALL BY NAME
    SELECT 'topic' AS source, sent_at AS arrived_at, * FROM $parsed_records
)
