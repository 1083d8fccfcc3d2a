SELECT column_name, count(value) AS value_count, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value
FROM (VALUES ('word_count'), ('quality_score')) AS wanted (column_name)
LEFT JOIN $measure_values USING (column_name)
GROUP BY column_name
