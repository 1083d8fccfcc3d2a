SELECT entity_text, entity_type,
       count(*) FILTER (NOT merged) AS mentions_before, count(*) FILTER (merged) AS mentions_after
FROM (
    SELECT text_clean, false AS merged FROM $silver_comments
    UNION ALL
    SELECT text_clean, true FROM $upsert_silver_comments
) JOIN $name_mentions USING (text_clean)
GROUP BY ALL
