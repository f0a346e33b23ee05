SELECT feature, text IS NULL AS is_missing, coalesce(text, '') AS level,
    count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'valid') AS valid_rows,
    avg(churn) FILTER (split = 'train' AND churn IN (0, 1)) AS train_churn_rate,
    avg(churn) FILTER (split = 'valid' AND churn IN (0, 1)) AS valid_churn_rate
FROM cells WHERE NOT numerical GROUP BY feature, text
