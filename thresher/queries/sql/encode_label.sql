WITH classes AS (SELECT min(churn) AS smaller, max(churn) AS larger, count(DISTINCT churn) = 2 AS two_classes
    FROM churn_train)
SELECT split, coalesce(churn::VARCHAR, 'null') AS churn_value,
    (CASE WHEN two_classes AND churn = larger THEN 1 WHEN two_classes AND churn = smaller THEN 0 END)::DOUBLE AS label,
    row_count, row_count / sum(row_count) OVER (PARTITION BY split) AS share, two_classes
FROM classes, (
    SELECT 'train' AS split, churn, count(*) AS row_count FROM churn_train GROUP BY ALL
    UNION ALL SELECT 'valid', churn, count(*) FROM churn_valid GROUP BY ALL
)
