WITH latest AS (
    SELECT project_name, run_id FROM run_settings JOIN selected_steps USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY project_name ORDER BY started_at DESC, run_id DESC) = 1
), copies AS (
    SELECT project_name, lower(feature) AS feature, bool_or(used IS TRUE) AS was_used
    FROM latest, feature_dictionary WHERE feature IS NOT NULL GROUP BY ALL
)
SELECT project_name, feature, coalesce(kept, was_used) AS used,
    CASE WHEN was_used IS NULL THEN 'inserted' WHEN kept <> was_used THEN 'updated' ELSE 'unchanged' END AS action
FROM copies FULL JOIN (FROM verdicts SEMI JOIN latest USING (run_id)) USING (project_name, feature)
