WITH judged AS (
    SELECT split, feature, text, value, EXISTS (
        FROM feature_dictionary AS line
        WHERE used AND feature_type = 'Numerical' AND lower(line.feature) = cells.feature AND missing = value
    ) AS is_sentinel
    FROM cells WHERE numerical
), text_columns AS (
    SELECT 'train' AS split, name AS feature FROM train_columns WHERE column_type = 'VARCHAR'
    UNION ALL SELECT 'valid', lower(column_name) FROM (DESCRIBE churn_valid) WHERE column_type = 'VARCHAR'
), commonest AS (
    SELECT split, feature, text AS commonest_lost FROM judged JOIN text_columns USING (split, feature)
    WHERE text IS NOT NULL AND value IS NULL GROUP BY split, feature, text
    QUALIFY row_number() OVER (PARTITION BY split, feature ORDER BY count(*) DESC, text) = 1
)
SELECT split, feature, count(*) - count(text) AS null_rows, count(text) - count(value) AS lost_rows,
    count(value) FILTER (is_sentinel) AS sentinel_rows, count(value) FILTER (NOT is_sentinel) AS good_rows,
    commonest_lost
FROM judged LEFT JOIN commonest USING (split, feature) GROUP BY ALL
