WITH labelled AS (
    SELECT file_name, trim(fields[list_position(names, 'churn')], ' ') AS label,
        count(*) FILTER (label = '0') OVER (PARTITION BY file_name ORDER BY line_no) AS negatives_before
    FROM extract_rows
)
SELECT file_name, count(*) FILTER (label = '1') AS positives, count(*) FILTER (label = '0') AS negatives,
    sum(negatives_before) FILTER (label = '1') / nullif(positives * negatives, 0) AS order_auc,
    coalesce(abs(order_auc - 0.5) > 3 * sqrt((positives + negatives + 1) / (12 * positives * negatives)), false)
        AS leaks
FROM extract_headers LEFT JOIN labelled USING (file_name) GROUP BY file_name
