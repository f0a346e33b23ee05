-- Covers names in single quotes without escapes.
WITH split AS (
    SELECT file_name, line_no, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header, [
        CASE WHEN regexp_full_match(field, '"[^"]*"') THEN field[2:-2] ELSE field END
        FOR field IN regexp_extract_all(line_text || ';', '("[^"]*"|[^;]*);', 1)
    ] AS fields
    FROM log_lines
), sound AS (
    SELECT file_name, line.line_no, line.fields[list_position(header.fields, 'varimp')] AS cell,
        try_cast(line.fields[list_position(header.fields, 'auc_train')] AS DOUBLE) AS auc_train,
        try_cast(line.fields[list_position(header.fields, 'auc_valid')] AS DOUBLE) AS auc_valid
    FROM split AS line JOIN split AS header USING (file_name)
    WHERE header.is_header AND NOT line.is_header AND len(line.fields) = len(header.fields)
        AND regexp_full_match(cell, $$\{\}|\{'variable': \{(\d+: '[^']*'(, )?)*\}(, '\w+': \{[^{}]*\})*\}$$)
), listed AS (
    SELECT *, regexp_extract(cell, $$'relative_importance': (\{[^}]*\})$$, 1) AS gains,
        unnest(CASE WHEN cell = '{}' THEN [NULL] ELSE regexp_extract_all(cell, $$\d+: '[^']*'$$) END) AS entry
    FROM sound
)
SELECT file_name, line_no, coalesce(split_part(entry, ':', 1)::INT + 1, 0) AS rank,
    split_part(entry, '''', 2) AS variable, split_part(variable, '.', 1) AS feature,
    CASE WHEN contains(variable, '.') THEN variable[strpos(variable, '.') + 1:] END AS level,
    try_cast(regexp_extract(gains, '[{ ]' || (rank - 1) || ': ([-+.\deE]+)', 1) AS DOUBLE) AS importance,
    CASE WHEN isfinite(COLUMNS('auc_')) THEN COLUMNS('auc_') END
FROM listed
