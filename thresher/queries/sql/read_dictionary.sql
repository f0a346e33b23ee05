SELECT line_no, lower(feature) AS feature, used, feature_type, missing, CASE
    WHEN coalesce(feature, '') = '' THEN 'no_name'
    WHEN used IS NOT TRUE THEN 'disabled'
    WHEN coalesce(feature_type, '') NOT IN ('Numerical', 'Categorical') THEN 'unknown_type'
    WHEN lower(feature) NOT IN (SELECT name FROM train_columns) THEN 'no_such_column'
    WHEN lower(feature) = 'churn' THEN 'target'
    WHEN feature_type = 'Categorical' AND lower(feature) IN (SELECT feature FROM enabled WHERE numerical)
    THEN 'overridden'
    WHEN EXISTS (
        FROM feature_dictionary AS earlier
        WHERE earlier.used AND earlier.line_no < line.line_no AND lower(earlier.feature) = lower(line.feature)
            AND earlier.feature_type = line.feature_type
    ) THEN 'repeated'
    ELSE 'enabled' END AS status
FROM feature_dictionary AS line
