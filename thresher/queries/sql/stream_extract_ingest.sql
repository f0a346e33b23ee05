WITH judged AS (
    SELECT file_name, trim(fields[list_position(names, 'subscriber_id')], ' ') AS key,
        trim(fields[list_position(names, 'churn')], ' ') AS label,
        CASE WHEN len(fields) <> len(names) THEN 'ragged'
            WHEN regexp_full_match(key, '[+-]?\d+') AND try_cast(key AS BIGINT) IS NOT NULL THEN 'accepted'
            ELSE 'keyless' END AS outcome
    FROM extract_rows
)
SELECT file_name, count(*) FILTER (outcome = 'accepted') AS accepted, count(*) FILTER (outcome = 'ragged') AS ragged,
    count(*) FILTER (outcome = 'keyless') AS keyless, count(*) FILTER (outcome = 'accepted' AND label = '1') AS churners
FROM judged GROUP BY file_name
