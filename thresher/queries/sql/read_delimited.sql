WITH texts AS (
    SELECT file_name, line_no, name, nullif(fields[list_position(names, name)], '') AS text, trim(text, ' ') AS trimmed
    FROM extract_rows, unnest([
        'subscriber_id', 'account_id', 'snapshot_date', 'tenure_months', 'monthly_fee', 'total_billed', 'support_calls',
        'contract_term', 'postal_zone', 'has_fiber', 'fax_minutes', 'agent_note', 'churn'
    ]) AS wanted (name)
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trimmed, '[+-]?\d+') THEN try_cast(trimmed AS BIGINT) END AS whole,
        CASE WHEN regexp_full_match(trimmed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(trimmed AS DOUBLE)) THEN try_cast(trimmed AS DOUBLE) END AS number,
        CASE WHEN regexp_full_match(trimmed, '\d{4}-\d\d-\d\d') THEN try_cast(trimmed AS DATE) END AS day,
        CASE lower(trimmed) WHEN 'true' THEN true WHEN 'false' THEN false END AS flag
    FROM texts
)
SELECT file_name,
    max(whole) FILTER (name = 'subscriber_id') AS subscriber_id,
    max(whole) FILTER (name = 'account_id') AS account_id,
    max(day) FILTER (name = 'snapshot_date') AS snapshot_date,
    max(number) FILTER (name = 'tenure_months') AS tenure_months,
    max(number) FILTER (name = 'monthly_fee') AS monthly_fee,
    max(number) FILTER (name = 'total_billed') AS total_billed,
    max(number) FILTER (name = 'support_calls') AS support_calls,
    max(text) FILTER (name = 'contract_term') AS contract_term,
    max(text) FILTER (name = 'postal_zone') AS postal_zone,
    max(flag) FILTER (name = 'has_fiber') AS has_fiber,
    max(number) FILTER (name = 'fax_minutes') AS fax_minutes,
    max(text) FILTER (name = 'agent_note') AS agent_note,
    try_cast(max(whole) FILTER (name = 'churn') AS INT) AS churn
FROM typed GROUP BY file_name, line_no
