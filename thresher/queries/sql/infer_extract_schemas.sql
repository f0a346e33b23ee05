WITH header_fields AS (
    SELECT file_name, generate_subscripts(headers, 1)::INT AS field_no, unnest(headers) AS header FROM extract_headers
), filled_values AS (
    SELECT * FROM (SELECT file_name, generate_subscripts(fields, 1) AS field_no, trim(unnest(fields), ' ') AS text
        FROM extract_rows)
    WHERE text <> ''
), fits AS (
    SELECT file_name, field_no, count(*) AS filled, CASE
        WHEN bool_and(regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS INT) IS NOT NULL) THEN 'int'
        WHEN bool_and(regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')) THEN 'double'
        WHEN bool_and(regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL) THEN 'date'
        WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean' END AS fit
    FROM filled_values GROUP BY ALL
)
SELECT file_name, header_fields.field_no, header, lower(header) AS column_name,
    count(*) OVER (PARTITION BY file_name, lower(header)) > 1 AS clashes,
    coalesce(filled, 0) AS filled, coalesce(fit, 'string') AS inferred_type
FROM header_fields LEFT JOIN fits USING (file_name, field_no)
