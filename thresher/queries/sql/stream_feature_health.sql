SELECT feature, coalesce(strftime(snapshot_date, '%Y-%m'), 'unknown') AS snapshot_month, count(*) AS row_count,
    1 - count(value) / count(*) AS null_share, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value
FROM cells WHERE split = 'train' AND numerical GROUP BY ALL
