WITH ranged AS (
    SELECT points, min(points) OVER () AS low, max(points) OVER () - low AS span
    FROM $comment_measures
),
sizes AS (
    SELECT least(20 * (points - low) // greatest(span, 1), 19) AS bin_no, count(*) AS size
    FROM ranged
    GROUP BY bin_no
)
SELECT bin_no::INT AS bin_no, (20 * low + bin_no * span) / 200000 AS bin_start,
       (20 * low + (bin_no + 1) * span) / 200000 AS bin_end, coalesce(size, 0) AS comment_count
FROM (SELECT *, unnest(range(20)) AS bin_no FROM (SELECT DISTINCT low, span FROM ranged))
LEFT JOIN sizes USING (bin_no)
