WITH cells AS (
    SELECT file_name, line_no, name, nullif(fields[list_position(names, name)], '') AS text,
        nullif(trim(text, ' '), '') AS trimmed
    FROM extract_rows, unnest(list_distinct(names)) AS header (name)
), text_columns AS (
    SELECT lower(feature) AS name FROM feature_dictionary
    WHERE used AND feature_type IN ('Numerical', 'Categorical') AND lower(feature) NOT IN ('', 'churn')
    GROUP BY ALL HAVING bool_and(feature_type = 'Categorical')
), fits AS (
    SELECT file_name, name, CASE
        WHEN bool_and(regexp_full_match(trimmed, '[+-]?\d+') AND try_cast(trimmed AS INT) IS NOT NULL) THEN 'int'
        WHEN bool_and(regexp_full_match(trimmed, '[+-]?\d+') AND try_cast(trimmed AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(trimmed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')) THEN 'double'
        WHEN bool_and(regexp_full_match(trimmed, '\d{4}-\d\d-\d\d') AND try_cast(trimmed AS DATE) NOTNULL) THEN 'date'
        WHEN bool_and(lower(trimmed) IN ('true', 'false')) THEN 'boolean' END AS fit
    FROM cells ANTI JOIN text_columns USING (name) WHERE trimmed IS NOT NULL GROUP BY ALL
)
SELECT file_name,
    coalesce(list(try_cast(trimmed AS INT) ORDER BY name) FILTER (fit = 'int'), []) AS ints,
    coalesce(list(try_cast(trimmed AS BIGINT) ORDER BY name) FILTER (fit = 'bigint'), []) AS bigints,
    coalesce(list(if(isfinite(try_cast(trimmed AS DOUBLE)), try_cast(trimmed AS DOUBLE), NULL) ORDER BY name)
        FILTER (fit = 'double'), []) AS doubles,
    coalesce(list(try_cast(trimmed AS DATE) ORDER BY name) FILTER (fit = 'date'), []) AS dates,
    coalesce(list(lower(trimmed) = 'true' ORDER BY name) FILTER (fit = 'boolean'), []) AS booleans,
    coalesce(list(text ORDER BY name) FILTER (fit IS NULL), []) AS strings
FROM cells LEFT JOIN fits USING (file_name, name) GROUP BY file_name, line_no
