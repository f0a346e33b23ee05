WITH types AS (
    SELECT split, name, replace(split_part(lower(column_type), ' ', 1), 'integer', 'int').replace('varchar', 'string')
        AS type
    FROM (
        SELECT 'train' AS split, * FROM train_columns
        UNION ALL SELECT 'valid', lower(column_name), column_type FROM (DESCRIBE churn_valid)
    )
)
SELECT name AS column_name,
    CASE any_value(numerical) WHEN true THEN 'numerical' WHEN false THEN 'categorical' ELSE 'ignored' END AS role,
    EXISTS (FROM feature_dictionary AS line WHERE lower(line.feature) = name) AS listed,
    max(type) FILTER (split = 'train') AS train_type, max(type) FILTER (split = 'valid') AS valid_type,
    count(*) = 2 AND min(type) = max(type) AS same_type
FROM types LEFT JOIN enabled ON feature = name GROUP BY name
