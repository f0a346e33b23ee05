SELECT 'file' AS kind, file_name AS source, count(fields) AS row_count,
    count(*) FILTER (len(fields) < len(header.names)) AS short_rows,
    count(*) FILTER (len(fields) > len(header.names)) AS long_rows
FROM extract_headers AS header LEFT JOIN extract_rows USING (file_name) GROUP BY ALL
UNION ALL SELECT 'table', 'churn_train', count(*), 0, 0 FROM churn_train
UNION ALL SELECT 'table', 'churn_valid', count(*), 0, 0 FROM churn_valid
