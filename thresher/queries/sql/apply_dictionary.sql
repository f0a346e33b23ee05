SELECT split, source.subscriber_id, source.churn, coalesce(numbers, []) AS numbers, coalesce(levels, []) AS levels
FROM (SELECT split, source, source.no AS row_no FROM stored_cells WHERE feature = 'churn') LEFT JOIN (
    SELECT split, row_no, list(value ORDER BY feature) FILTER (numerical) AS numbers,
        list(text ORDER BY feature) FILTER (NOT numerical) AS levels
    FROM cells GROUP BY ALL
) USING (split, row_no)
