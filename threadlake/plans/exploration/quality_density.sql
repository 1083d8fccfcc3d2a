WITH scores AS (
    SELECT quality_score AS score, min(points) OVER () AS low, max(points) OVER () - low AS span,
           stddev_samp(quality_score) OVER () * pow(count(*) OVER (), -0.2) AS width
    FROM $comment_measures
),
steps AS (
    SELECT score, width, step_no, (200 * low + step_no * span) / 2000000 AS quality_score
    FROM (SELECT *, unnest(range(201))::INT AS step_no FROM scores WHERE span > 0)
)
SELECT step_no, quality_score,
       avg(exp(-pow((score - quality_score) / width, 2) / 2) / (width * sqrt(2 * pi()))) AS density
FROM steps
GROUP BY ALL
