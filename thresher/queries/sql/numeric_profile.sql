SELECT split, feature, count(value) AS filled, count(*) - count(value) AS null_rows,
    count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value,
    list(value ORDER BY value NULLS LAST)[(count(value) + 1) // 2] AS median_value, stddev_samp(value) AS std_dev,
    max(copies) / nullif(count(value), 0) AS top_share
FROM (SELECT *, count(value) OVER (PARTITION BY split, feature, value) AS copies FROM cells WHERE numerical)
GROUP BY split, feature
