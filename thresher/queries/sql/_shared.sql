train_columns AS (
    SELECT lower(column_name) AS name, column_type FROM (DESCRIBE churn_train)
)

-- The training columns that the dictionary switches on; Numerical wins.
enabled AS (
    SELECT lower(feature) AS feature, bool_or(feature_type = 'Numerical') AS numerical
    FROM feature_dictionary
    WHERE used AND feature_type IN ('Numerical', 'Categorical')
        AND lower(feature) IN (SELECT name FROM train_columns WHERE name <> 'churn')
    GROUP BY ALL
)

-- One row per stored value of either table, as text.
stored_cells AS (
    SELECT 'train' AS split, * FROM (
        SELECT {'no': row_number() OVER (), 'subscriber_id': subscriber_id, 'account_id': account_id,
                'snapshot_date': snapshot_date, 'churn': churn} AS source, COLUMNS(*)::VARCHAR
        FROM churn_train
    ) UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE source)))
    UNION ALL
    SELECT 'valid', * FROM (
        SELECT {'no': row_number() OVER (), 'subscriber_id': subscriber_id, 'account_id': account_id,
                'snapshot_date': snapshot_date, 'churn': churn} AS source, COLUMNS(*)::VARCHAR
        FROM churn_valid
        UNION ALL BY NAME
        SELECT COLUMNS(*)::VARCHAR FROM churn_train WHERE false
    ) UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE source)))
)

-- The same for enabled features, with the number that the text stands for.
cells AS (
    SELECT split, source.no AS row_no, source.subscriber_id, source.account_id, source.snapshot_date, source.churn,
        feature, numerical, text,
        CASE WHEN numerical AND regexp_full_match(trim(text, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) + 0 END AS value
    FROM stored_cells JOIN enabled USING (feature)
)

labelled_cells AS (
    SELECT * FROM cells WHERE split = 'train' AND churn IN (0, 1)
)

-- Labelled training cells by level, or by how many of nine decile edges lie below the number.
binned_cells AS (
    SELECT row_no, churn, feature,
        CASE WHEN NOT numerical THEN text
            WHEN value IS NOT NULL THEN len([edge FOR edge IN edges IF edge < value])::VARCHAR END AS bin
    FROM labelled_cells LEFT JOIN (
        SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
        FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM labelled_cells WHERE value IS NOT NULL
            GROUP BY ALL)
    ) USING (feature)
)

split_extracts AS (
    SELECT *, [
        CASE WHEN regexp_full_match(field, '"[^"]*"') THEN field[2:-2] ELSE field END
        FOR field IN regexp_extract_all(line_text || '|', '("[^"]*"|[^|]*)\|', 1)
    ] AS fields
    FROM extract_lines
)

extract_headers AS (
    SELECT file_name, line_text AS header_text, fields AS headers, [lower(field) FOR field IN fields] AS names
    FROM split_extracts QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
)

extract_rows AS (
    SELECT * FROM split_extracts JOIN extract_headers USING (file_name)
    WHERE trim(line_text, ' ') <> '' AND line_text <> header_text
)

resolved_names AS (
    SELECT ranking_id, archive.line_no, lower(archive.feature) AS ranked_name,
        coalesce(any_value(own.name), arg_max(lower(line.feature), line.line_no)) AS resolved,
        coalesce(any_value(own.name),
            first(lower(line.feature) ORDER BY length(lower(line.feature)) DESC, line.line_no DESC))
            AS longest_match,
        CASE WHEN count(own.name) > 0 THEN 'column' WHEN count(line.feature) = 0 THEN 'unmatched'
            WHEN count(DISTINCT lower(line.feature)) = 1 THEN 'level' ELSE 'ambiguous' END AS resolution
    FROM ranking_archive AS archive
    LEFT JOIN train_columns AS own ON own.name = lower(archive.feature) AND own.name <> 'churn'
    LEFT JOIN (SELECT * FROM feature_dictionary WHERE used AND feature_type = 'Categorical' AND feature <> '') AS line
        ON contains(lower(archive.feature), lower(line.feature))
    GROUP BY ranking_id, archive.line_no, archive.feature
)

-- One row per logged model, with finite metrics and named importance entries only.
logged AS (
    SELECT run_id, workflow, step, logged_at, new_var_used,
        CASE WHEN isfinite(COLUMNS('auc_')) THEN COLUMNS('auc_') END,
        [entry FOR entry IN coalesce(varimp, []) IF entry.variable IS NOT NULL] AS entries,
        [entry.variable FOR entry IN entries] AS variables,
        list_position(variables, 'random_variable') AS probe_rank
    FROM run_log QUALIFY row_number() OVER (PARTITION BY run_id, workflow, step) = 1
)

logged_entries AS (
    SELECT run_id, workflow, step, probe_rank, rank::INT AS rank, entry.variable,
        split_part(entry.variable, '.', 1) AS feature,
        CASE WHEN contains(entry.variable, '.') THEN entry.variable[strpos(entry.variable, '.') + 1:] END AS level,
        CASE WHEN isfinite(entry.importance) THEN entry.importance END AS importance,
        CASE WHEN isfinite(entry.importance) AND entry.importance > 0 THEN entry.importance ELSE 0 END AS weight
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS rank FROM logged)
)

weak_entries AS (
    SELECT * FROM logged_entries WHERE workflow = 'elimination' AND rank > probe_rank
)

limited_runs AS (
    SELECT * REPLACE (CASE WHEN isfinite(auc_limit) THEN auc_limit ELSE 0.85 END AS auc_limit) FROM run_settings
)

selected_steps AS (
    SELECT run_id, max(step) AS last_step,
    coalesce(max(step) FILTER (auc_train >= auc_limit), min(step)) AS selected_step
    FROM logged JOIN limited_runs USING (run_id) WHERE workflow = 'elimination' GROUP BY ALL
)

-- Whether each run that logged an elimination kept each of its enabled features.
verdicts AS (
    SELECT DISTINCT run_id, project_name, feature, NOT EXISTS (
        FROM weak_entries AS weak WHERE weak.run_id = run.run_id AND weak.step < selected_step
            AND weak.feature = run.feature
    ) AS kept
    FROM (SELECT *, unnest(enabled_features) AS feature FROM run_settings JOIN selected_steps USING (run_id)) AS run
    WHERE feature IS NOT NULL
)

selections AS (
    SELECT *, coalesce((SELECT list(feature ORDER BY feature) FROM verdicts WHERE kept AND run_id = run.run_id), [])
        AS kept_features
    FROM run_settings AS run JOIN selected_steps USING (run_id)
)

counted_scores AS (
    SELECT * REPLACE (score + 0 AS score) FROM model_scores WHERE churn IN (0, 1) AND isfinite(score)
)

score_steps AS (
    SELECT *, (sum(p) OVER higher)::BIGINT AS tp, (sum(n) OVER higher)::BIGINT AS fp,
        (sum(p) OVER model)::BIGINT AS positives, (sum(n) OVER model)::BIGINT AS negatives
    FROM (SELECT trial_id, step, split, score, sum(churn) AS p, sum(1 - churn) AS n FROM counted_scores GROUP BY ALL)
    WINDOW model AS (PARTITION BY trial_id, step, split),
    higher AS (PARTITION BY trial_id, step, split ORDER BY score DESC)
)
